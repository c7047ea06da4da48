"""Recommendations, funnels and unanswered searches on rows made up here."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.operators import funnel, recommend
from landfall.streaming import searches

LANDED = (
    "user_id int, session_id string, action_time_ms long, search_keyword string, click_category_id int, "
    "click_product_id int, order_category_ids string, pay_category_ids string"
)


def actions(rng, n):
    """Random actions with a hot user and session, nulls, repeated rows and equal times."""
    rows = []
    for _ in range(n):
        user = rng.choice([777, 777, -1, None, *range(25)])
        kind = rng.choice("scop-")
        rows.append((
            user,
            rng.choice(["hot", "hot", None, *"abcdefgh"]),
            rng.choice([None, -5, *range(0, 3_000_000, 50_000)]),
            rng.choice(["tea", "Tea", ""]) if kind == "s" else None,
            rng.randint(1, 5) if kind == "c" else rng.choice([None, -1]),
            rng.choice([-1, None, *range(1, 40)]),
            "1,2" if kind == "o" else None,
            "1" if kind == "p" else None,
        ))
    return rows + rows[: n // 5]


def by_sql(rows, sql):
    con = duckdb.connect()
    con.execute("CREATE TABLE landed (" + LANDED.replace(" long", " bigint").replace(" string", " varchar") + ")")
    if rows:
        con.executemany("INSERT INTO landed VALUES (?, ?, ?, ?, ?, ?, ?, ?)", rows)
    return sorted(con.execute(sql).fetchall(), key=str)


@pytest.mark.parametrize("n", [0, 40, 600])
def test_recommendations_in_blocks_match_sql(spark, monkeypatch, n):
    monkeypatch.setattr(recommend, "PRODUCTS", 9)  # so that there are several blocks and groups
    monkeypatch.setattr(recommend, "CLICKS", 60)
    monkeypatch.setattr(recommend, "USERS", 7)
    rows = actions(random.Random(n), n)
    found = recommend.recommend_products(spark.createDataFrame(rows, LANDED))
    assert sorted(map(tuple, found.collect()), key=str) == by_sql(rows, recommend.RECOMMEND_PRODUCTS_SQL)


@pytest.mark.parametrize("n", [0, 500])
def test_funnel_matches_sql(spark, n):
    rows = actions(random.Random(n), n)
    found = funnel.ordered_funnel(spark.createDataFrame(rows, LANDED)).collect()
    assert sorted(map(tuple, found), key=str) == by_sql(rows, funnel.ORDERED_FUNNEL_SQL)
    assert not n or {r["steps"] for r in found} >= {4}


def test_late_clicks_answer_searches(spark):
    rows = actions(random.Random(5), 500)
    # two batches, the clicks of the first half come late; one batch is stored twice
    early, late = [r for i, r in enumerate(rows) if i % 2 or not r[4]], [r for i, r in enumerate(rows) if not i % 2 and r[4]]
    stored = [searches.search_events(spark.createDataFrame(part, LANDED)) for part in (early, late, early)]
    together = lambda parts: searches.unanswered_searches(parts[0].unionByName(parts[1])).collect()
    expected = by_sql(rows, searches.UNANSWERED_SEARCHES_SQL)
    assert sorted(map(tuple, together([stored[0], stored[1].unionByName(stored[2])])), key=str) == expected
    assert sum(r["unanswered"] for r in together([stored[0], stored[0]])) > sum(r[2] for r in expected)


def test_unanswered_searches_of_nothing(spark):
    none = searches.search_events(spark.createDataFrame([], LANDED))
    assert searches.unanswered_searches(none.withColumn("ms", F.col("ms"))).collect() == []

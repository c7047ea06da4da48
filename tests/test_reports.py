"""Reports over landed rows checked against brute force on rows built here."""

from itertools import combinations

from pyspark.sql import functions as F

from landfall.operators.attribution import attribute_pays_to_searches
from landfall.operators.baskets import paid_category_rules
from landfall.operators.users import detect_crawler_users
from landfall.streaming.orders import order_events, unpaid_orders


def test_category_rules_match_counting_every_set(spark):
    lists = ["1,2,3", "3,2,1,1", "1,2", "2, 3", "1,2,3,x", "4", "-1", "", None, "4,5", "5,4,-1", "4,5,1", "10,2", "2,10,1", "10,2,2"]
    got = paid_category_rules(spark.createDataFrame([(x,) for x in lists], "pay_category_ids string"))
    baskets = [{int(i) for i in (x or "").replace(" ", "").split(",") if i.isdigit()} for x in lists]
    baskets = [b for b in baskets if b]
    holding = lambda items: sum(set(items) <= b for b in baskets)
    want = {}
    for size in (2, 3, 4):
        for items in combinations(sorted(set().union(*baskets)), size):
            if holding(items) >= 3:
                for one in items:
                    rest = [i for i in items if i != one]
                    share = holding(items) / holding(rest)
                    want[",".join(map(str, rest)), one] = (holding(items), share, share / (holding([one]) / len(baskets)))
    rows = got.collect()
    assert len(rows) == len(want) > 10
    for r in rows:
        baskets_, confidence, lift = want[r.antecedent, r.consequent]
        assert r.baskets == baskets_ and abs(r.confidence - confidence) < 1e-9 and abs(r.lift - lift) < 1e-9


def test_category_rules_of_no_baskets(spark):
    assert paid_category_rules(spark.createDataFrame([(None,)], "pay_category_ids string")).collect() == []


def test_pays_go_to_the_latest_search_also_from_earlier_hours(spark):
    hour = 3_600_000
    rows = [
        ("a", 0, "shoe", None), ("a", 10, "Shoe", None), ("a", 10, "bag", None), ("a", 10, None, "1"),
        ("a", 5 * hour, None, "1,2"), ("a", 5 * hour + 1, "hat", "3"), ("b", 7, None, "1"), ("b", 8, "hat", None),
        (None, 9, "hat", "1"), ("b", -5, "old", None), ("b", None, "old", None),
    ]
    df = spark.createDataFrame(rows, "session_id string, action_time_ms long, search_keyword string, pay_category_ids string")
    got = {r.keyword: tuple(r)[1:] for r in attribute_pays_to_searches(df).collect()}
    assert got == {"shoe": (1, 0, 0), "Shoe": (1, 2, 1), "bag": (1, 0, 0), "hat": (2, 1, 1), None: (0, 1, 1)}


def test_late_pays_withdraw_orders(spark):
    day = 86_400_000
    schema = "user_id int, action_time_ms long, order_category_ids string, order_product_ids string, pay_category_ids string, pay_product_ids string"
    batch = lambda *rows: order_events(spark.createDataFrame([(u, ms, None, o, None, p) for u, ms, o, p in rows], schema))
    first = batch(
        (1, 5, "7,8,8", None), (1, 5, "7", None), (2, day - 1, "7", None), (2, 2 * day - 1, None, "7"), (3, 0, "7", None), (3, day + 1, None, "7"),
        (4, 9, "6", "6"), (4, 10, "6,-1", None), (-1, 1, "5", None), (5, 4 * day, "5", None), (-1, 9 * day, None, None), (6, 5 * day - 1, None, None),
    )
    orders = lambda events: sorted(map(tuple, unpaid_orders(events).collect()))
    assert orders(first) == [(1, 7, 5), (1, 8, 5), (3, 7, 0), (4, 6, 10)]
    late = batch((1, 6, None, "8"), (5, 5 * day, None, None))
    assert orders(first.unionByName(late)) == [(1, 7, 5), (3, 7, 0), (4, 6, 10), (5, 5, 4 * day)]


def test_crawlers_act_often_and_around_the_clock(spark):
    always = spark.range(24 * 40).select(F.lit(1).alias("user_id"), (F.col("id") % 24).alias("h"))
    burst = spark.range(500).select(F.lit(2).alias("user_id"), F.lit(9).alias("h"))
    steady = spark.range(24).select(F.lit(3).alias("user_id"), F.col("id").alias("h"))
    rows = always.union(burst).union(steady).select(
        "user_id", F.lit("2024-05-01").alias("dt"), F.lpad(F.col("h").cast("string"), 2, "0").alias("hr"), F.lit(None).cast("string").alias("pay_category_ids")
    )
    assert [tuple(r) for r in detect_crawler_users(rows).collect()] == [(1, 960, 1, 24, 40, 0)]

"""Which searches led to payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.actions import is_pay, is_search

HOUR_MS = 3_600_000


def attribute_pays_to_searches(landed: DataFrame) -> DataFrame:
    """Per keyword: its searches, the pays credited to it and the sessions of those pays.

    A pay is credited to the latest search of its session up to its own time; among
    searches at that time, to the smallest keyword. Pays without an earlier search
    form a row with a null keyword.

    Actions are first combined per (session, time). The latest search is then looked up
    within the hour, and beyond it among one row per hour, so that a session that
    holds a large share of all rows is sorted by many tasks.
    """
    valid = landed.filter(F.col("session_id").isNotNull() & (F.col("action_time_ms") >= 0) & (is_search() | is_pay()))
    searches = valid.filter(is_search()).groupBy(F.col("search_keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches")
    )
    moments = valid.groupBy(
        "session_id", F.expr(f"action_time_ms div {HOUR_MS}").alias("hour"), F.col("action_time_ms").alias("ms")
    ).agg(F.min("search_keyword").alias("keyword"), F.count_if(is_pay()).alias("pays"))
    within = Window.partitionBy("session_id", "hour").orderBy("ms")
    known = moments.withColumn("keyword", F.last("keyword", ignorenulls=True).over(within))

    hours = moments.groupBy("session_id", "hour").agg(
        F.max_by("keyword", F.when(F.col("keyword").isNotNull(), F.col("ms"))).alias("last")
    )
    before = Window.partitionBy("session_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("session_id", "hour", F.last("last", ignorenulls=True).over(before).alias("carried"))
    credited = (
        known.filter(F.col("pays") > 0)
        .join(carried, ["session_id", "hour"])
        .groupBy(F.coalesce("keyword", "carried").alias("keyword"), "session_id")
        .agg(F.sum("pays").alias("pays"))
        .groupBy("keyword")
        .agg(F.sum("pays").alias("pays"), F.count(F.lit(1)).alias("paying_sessions"))
    )
    return (
        searches.unionByName(credited, allowMissingColumns=True)
        .groupBy("keyword")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("searches", "pays", "paying_sessions")])
    )


# --- reference SQL (DuckDB) over a view ``landed`` of landed rows -----------------------

ATTRIBUTE_PAYS_TO_SEARCHES_SQL = """
WITH valid AS (SELECT * FROM landed WHERE session_id IS NOT NULL AND action_time_ms >= 0),
searches AS (SELECT session_id, action_time_ms, min(search_keyword) AS keyword FROM valid
             WHERE search_keyword IS NOT NULL GROUP BY 1, 2),
credited AS (SELECT p.session_id, s.keyword FROM (SELECT * FROM valid WHERE pay_category_ids IS NOT NULL) p
             ASOF LEFT JOIN searches s ON p.session_id = s.session_id AND p.action_time_ms >= s.action_time_ms),
pays AS (SELECT keyword, count(*) AS pays, count(DISTINCT session_id) AS paying_sessions FROM credited GROUP BY 1),
searched AS (SELECT search_keyword AS keyword, count(*) AS searches FROM valid WHERE search_keyword IS NOT NULL GROUP BY 1)
SELECT coalesce(s.keyword, p.keyword) AS keyword, coalesce(searches, 0) AS searches, coalesce(pays, 0) AS pays,
       coalesce(paying_sessions, 0) AS paying_sessions
FROM searched s FULL JOIN pays p ON s.keyword = p.keyword
"""

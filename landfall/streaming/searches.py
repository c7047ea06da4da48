"""Searches that led to no click, from events stored batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.actions import is_click, is_search

CLICK_WITHIN_MS = 600_000


def search_events(rows: DataFrame) -> DataFrame:
    """A batch's distinct searches and clicks of sessions, and the time of its latest action."""
    known = rows.filter(F.col("session_id").isNotNull() & (F.col("action_time_ms") >= 0))
    columns = ["session_id", F.col("action_time_ms").alias("ms")]
    searches = known.filter(is_search()).select(F.lit("search").alias("kind"), *columns, F.col("search_keyword").alias("keyword"))
    clicks = known.filter(is_click()).select(F.lit("click").alias("kind"), *columns)
    latest = known.agg(F.max("action_time_ms").alias("ms")).select(F.lit("latest").alias("kind"), "ms")
    return searches.unionByName(clicks, allowMissingColumns=True).distinct().unionByName(latest, allowMissingColumns=True)


def unanswered_searches(events: DataFrame, within_ms: int = CLICK_WITHIN_MS) -> DataFrame:
    """Per keyword: searches whose time for a click has passed, and how many had none.

    All events stored so far are judged, so a click that arrives late answers its search,
    and a batch that was written twice changes nothing. An answer lies in the search's own
    period of ``within_ms`` or in the next one: clicks count for two periods, and a
    session's periods are looked at apart, which splits a session of many actions.
    """
    latest = events.filter("kind = 'latest'").agg(F.max("ms")).first()[0]
    period = F.call_function("div", F.col("ms"), F.lit(within_ms))
    periods = F.when(F.col("kind") == "click", F.array(period, period - 1)).otherwise(F.array(period))
    placed = events.filter("kind <> 'latest'").distinct().withColumn("period", F.explode(periods))
    # RANGE takes in a click at the very time of the search
    later = Window.partitionBy("session_id", "period").orderBy("ms").rangeBetween(0, within_ms)
    clicks = F.count(F.when(F.col("kind") == "click", 1)).over(later)
    ended = placed.withColumn("clicks", clicks).filter((F.col("kind") == "search") & (F.col("ms") + within_ms <= F.lit(latest)))
    return ended.groupBy("keyword").agg(F.count(F.lit(1)).alias("searches"), F.count_if(F.col("clicks") == 0).alias("unanswered"))


# Reference SQL (DuckDB) over a view ``landed`` of landed rows.
UNANSWERED_SEARCHES_SQL = f"""
WITH valid AS (SELECT * FROM landed WHERE session_id IS NOT NULL AND action_time_ms >= 0),
searches AS (SELECT DISTINCT session_id, search_keyword AS keyword, action_time_ms AS ms FROM valid
             WHERE search_keyword IS NOT NULL AND action_time_ms + {CLICK_WITHIN_MS} <= (SELECT max(action_time_ms) FROM valid))
SELECT keyword, count(*) AS searches, count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM valid c WHERE c.session_id = s.session_id AND c.click_category_id <> -1
    AND c.action_time_ms BETWEEN s.ms AND s.ms + {CLICK_WITHIN_MS})) AS unanswered
FROM searches s GROUP BY keyword
"""

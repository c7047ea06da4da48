"""How far sessions get from search to pay, step by step in time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.actions import is_click, is_order, is_pay, is_search
from landfall.settings import shared_dir

STEPS = {"search": is_search, "click": is_click, "order": is_order, "pay": is_pay}


def ordered_funnel(landed: DataFrame) -> DataFrame:
    """Per session: search_ms, the click after it, the order after that, its pay, and the steps taken.

    Each step is the earliest action of its kind later than the step before it, and null
    if there is none. Rows without a session or with a null or negative time do not count.

    Actions are first combined per (session, time), which repeated rows do not change. A
    step then joins them with one row per session and takes a minimum, both of which
    Spark splits over tasks for a session that holds a large share of all actions.
    """
    shared_dir(landed.sparkSession)
    valid = landed.filter(F.col("session_id").isNotNull() & (F.col("action_time_ms") >= 0))
    moments = valid.groupBy("session_id", F.col("action_time_ms").alias("ms"))
    moments = moments.agg(*[F.bool_or(of_kind()).alias(kind) for kind, of_kind in STEPS.items()]).checkpoint()
    taken = moments.groupBy("session_id").agg(F.min(F.when(F.col("search"), F.col("ms"))).alias("search_ms"))
    for before, kind in zip(STEPS, list(STEPS)[1:]):
        reached = taken.filter(F.col(f"{before}_ms").isNotNull()).select("session_id", f"{before}_ms")
        later = moments.filter(kind).join(reached, "session_id").filter(F.col("ms") > F.col(f"{before}_ms"))
        taken = taken.join(later.groupBy("session_id").agg(F.min("ms").alias(f"{kind}_ms")), "session_id", "left")
    times = [f"{kind}_ms" for kind in STEPS]
    steps = reduce(Column.__add__, [F.col(t).isNotNull().cast("int") for t in times])
    return taken.select("session_id", steps.alias("steps"), *times)


# --- reference SQL (DuckDB) over a view ``landed`` of landed rows -----------------------

ORDERED_FUNNEL_SQL = """
WITH valid AS (SELECT *, action_time_ms AS ms FROM landed WHERE session_id IS NOT NULL AND action_time_ms >= 0),
s AS (SELECT session_id, min(ms) FILTER (WHERE search_keyword IS NOT NULL) AS search_ms FROM valid GROUP BY 1),
c AS (SELECT s.session_id, search_ms, min(ms) AS click_ms FROM s LEFT JOIN valid v
      ON v.session_id = s.session_id AND click_category_id <> -1 AND ms > search_ms GROUP BY 1, 2),
o AS (SELECT c.session_id, search_ms, click_ms, min(ms) AS order_ms FROM c LEFT JOIN valid v
      ON v.session_id = c.session_id AND order_category_ids IS NOT NULL AND ms > click_ms GROUP BY 1, 2, 3),
p AS (SELECT o.session_id, search_ms, click_ms, order_ms, min(ms) AS pay_ms FROM o LEFT JOIN valid v
      ON v.session_id = o.session_id AND pay_category_ids IS NOT NULL AND ms > order_ms GROUP BY 1, 2, 3, 4)
SELECT session_id, (search_ms IS NOT NULL)::INT + (click_ms IS NOT NULL)::INT + (order_ms IS NOT NULL)::INT
       + (pay_ms IS NOT NULL)::INT AS steps, search_ms, click_ms, order_ms, pay_ms FROM p
"""

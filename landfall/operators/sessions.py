"""Session and page-flow analytics over landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.actions import kind_counts, valid_id
from landfall.operators.sequences import page_jumps, page_triples
from landfall.functions.times import utc_day_of_millis


def _non_negative(c):
    return F.when(c >= 0, c)


def session_summary(landed: DataFrame) -> DataFrame:
    """Per non-null session_id: actions, users, first/last non-negative time, duration, pages, kinds.

    One aggregation; the distinct counts are planned by Spark as a two-step
    aggregate on (session, value), so a hot session is combined map-side.
    """
    ms = _non_negative(F.col("action_time_ms"))
    agg = landed.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct(F.when(valid_id(F.col("user_id")), F.col("user_id"))).alias("users"),
        F.min(ms).alias("first_ms"),
        F.max(ms).alias("last_ms"),
        F.count_distinct(F.when(valid_id(F.col("page_id")), F.col("page_id"))).alias("pages"),
        *kind_counts(),
    )
    return agg.select(
        "session_id",
        "actions",
        "users",
        "first_ms",
        "last_ms",
        (F.col("last_ms") - F.col("first_ms")).alias("duration_ms"),
        "pages",
        "searches",
        "clicks",
        "orders",
        "pays",
    )


def approx_session_duration_quantiles(
    landed: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Per UTC day of a session's first_ms: session count and approximate duration quantiles.

    ``percentile_approx`` keeps a mergeable quantile sketch per day; its rank
    error is at most sessions / ``accuracy``.
    """
    sessions = session_summary(landed).filter(F.col("first_ms").isNotNull())
    q = F.percentile_approx("duration_ms", list(quantiles), accuracy)
    agg = sessions.groupBy(utc_day_of_millis(F.col("first_ms")).alias("dt")).agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    )
    names = [f"p{int(round(x * 100))}_ms" for x in quantiles]
    return agg.select("dt", "sessions", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def page_jump_conversion_rate(landed: DataFrame, flow: list[int] | None = None) -> DataFrame:
    """Single-step conversion between consecutive pages of ``flow`` (default pages 1..7).

    visits(a) counts rows on page a; jumps(a, b) counts neighbouring rows of a
    session going from a to b; rate = jumps / visits.
    """
    flow = flow or [1, 2, 3, 4, 5, 6, 7]
    steps = [(a, b) for a, b in zip(flow, flow[1:])]
    pages = sorted(set(flow[:-1]))
    valid = landed.filter(F.col("session_id").isNotNull() & F.col("action_time_ms").isNotNull())
    visits = valid.filter(F.col("page_id").isin(pages)).groupBy(F.col("page_id").alias("from_page")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    pair_cond = F.lit(False)
    for a, b in steps:
        pair_cond = pair_cond | ((F.col("from_page") == a) & (F.col("to_page") == b))
    jumps = page_jumps(landed).filter(pair_cond).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("jumps")
    )
    spark = landed.sparkSession
    wanted = spark.createDataFrame(steps, "from_page int, to_page int")
    out = wanted.join(visits, "from_page", "left").join(jumps, ["from_page", "to_page"], "left")
    visits_c = F.coalesce(F.col("visits"), F.lit(0))
    jumps_c = F.coalesce(F.col("jumps"), F.lit(0))
    return out.select(
        "from_page",
        "to_page",
        visits_c.cast("bigint").alias("visits"),
        jumps_c.cast("bigint").alias("jumps"),
        F.when(visits_c > 0, jumps_c / visits_c).alias("rate"),
    )


def top_page_paths(landed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent three-page paths of neighbouring rows within sessions."""
    counts = page_triples(landed).groupBy("page1", "page2", "page3").agg(F.count(F.lit(1)).alias("paths"))
    order = [F.col("paths").desc(), F.col("page1"), F.col("page2"), F.col("page3")]
    top = counts.orderBy(*order).limit(k)
    return top.select("page1", "page2", "page3", "paths", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def page_jump_edges(landed: DataFrame) -> DataFrame:
    """Weighted page graph (src, dst, weight): jumps between different valid pages."""
    jumps = page_jumps(landed).filter(
        valid_id(F.col("from_page")) & valid_id(F.col("to_page")) & (F.col("from_page") != F.col("to_page"))
    )
    return jumps.groupBy(F.col("from_page").alias("src"), F.col("to_page").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def landed_partition_stats(landed: DataFrame) -> DataFrame:
    """Per (dt, hr): rows, distinct valid users, distinct sessions, event-time range."""
    return landed.groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(valid_id(F.col("user_id")), F.col("user_id"))).alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("action_time_ms").alias("min_action_ms"),
        F.max("action_time_ms").alias("max_action_ms"),
    )


def daily_session_conversion(landed: DataFrame) -> DataFrame:
    """Per day of a session's first action: sessions, and how many searched,
    clicked, ordered and paid, with click→order and order→pay conversion.

    Built on :func:`session_summary` (one aggregate per session), then one small
    aggregate per day.
    """
    s = session_summary(landed).filter(F.col("first_ms").isNotNull())
    per_day = s.groupBy(utc_day_of_millis(F.col("first_ms")).alias("dt")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("searches") > 0).alias("searching"),
        F.count_if(F.col("clicks") > 0).alias("clicking"),
        F.count_if(F.col("orders") > 0).alias("ordering"),
        F.count_if(F.col("pays") > 0).alias("paying"),
    )
    return per_day.select(
        "*",
        F.when(F.col("clicking") > 0, F.col("ordering") / F.col("clicking")).alias("order_per_click"),
        F.when(F.col("ordering") > 0, F.col("paying") / F.col("ordering")).alias("pay_per_order"),
    )


# --- reference SQL (DuckDB) over a view ``landed`` of landed rows -----------------------

SESSION_SUMMARY_SQL = """
SELECT session_id, count(*) AS actions,
       count(DISTINCT user_id) FILTER (WHERE user_id <> -1) AS users,
       min(action_time_ms) FILTER (WHERE action_time_ms >= 0) AS first_ms,
       max(action_time_ms) FILTER (WHERE action_time_ms >= 0) AS last_ms,
       max(action_time_ms) FILTER (WHERE action_time_ms >= 0)
         - min(action_time_ms) FILTER (WHERE action_time_ms >= 0) AS duration_ms,
       count(DISTINCT page_id) FILTER (WHERE page_id <> -1) AS pages,
       count(*) FILTER (WHERE search_keyword IS NOT NULL) AS searches,
       count(*) FILTER (WHERE click_category_id IS NOT NULL AND click_category_id <> -1) AS clicks,
       count(*) FILTER (WHERE order_category_ids IS NOT NULL) AS orders,
       count(*) FILTER (WHERE pay_category_ids IS NOT NULL) AS pays
FROM landed WHERE session_id IS NOT NULL GROUP BY session_id
"""

_STEPS_SQL = """
SELECT session_id, page_id,
       lead(page_id, 1) OVER w AS next1, lead(page_id, 2) OVER w AS next2,
       lead(session_id, 1) OVER w AS s1, lead(session_id, 2) OVER w AS s2
FROM landed WHERE session_id IS NOT NULL AND action_time_ms IS NOT NULL
WINDOW w AS (PARTITION BY session_id ORDER BY action_time_ms, page_id)
"""

PAGE_JUMP_CONVERSION_RATE_SQL = f"""
WITH flow(from_page, to_page) AS (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)),
visits AS (SELECT page_id AS from_page, count(*) AS visits FROM landed
           WHERE session_id IS NOT NULL AND action_time_ms IS NOT NULL GROUP BY 1),
jumps AS (SELECT page_id AS from_page, next1 AS to_page, count(*) AS jumps FROM ({_STEPS_SQL})
          WHERE s1 IS NOT NULL GROUP BY 1, 2)
SELECT f.from_page, f.to_page, coalesce(v.visits, 0) AS visits, coalesce(j.jumps, 0) AS jumps,
       CASE WHEN coalesce(v.visits, 0) > 0 THEN coalesce(j.jumps, 0) / v.visits END AS rate
FROM flow f LEFT JOIN visits v USING (from_page) LEFT JOIN jumps j USING (from_page, to_page)
"""

TOP_PAGE_PATHS_SQL = f"""
SELECT page1, page2, page3, paths, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY paths DESC, page1, page2, page3) AS rank FROM (
    SELECT page_id AS page1, next1 AS page2, next2 AS page3, count(*) AS paths FROM ({_STEPS_SQL})
    WHERE s2 IS NOT NULL GROUP BY 1, 2, 3)
) WHERE rank <= 20
"""

LANDED_PARTITION_STATS_SQL = """
SELECT dt, hr, count(*) AS rows, count(DISTINCT user_id) FILTER (WHERE user_id <> -1) AS users,
       count(DISTINCT session_id) AS sessions, min(action_time_ms) AS min_action_ms,
       max(action_time_ms) AS max_action_ms
FROM landed GROUP BY dt, hr
"""

DAILY_SESSION_CONVERSION_SQL = f"""
WITH s AS (SELECT * FROM ({SESSION_SUMMARY_SQL}) WHERE first_ms IS NOT NULL),
d AS (SELECT strftime(make_timestamp(CAST(trunc(first_ms / 1000.0) AS BIGINT) * 1000000), '%Y-%m-%d') AS dt,
             count(*) AS sessions, count(*) FILTER (WHERE searches > 0) AS searching,
             count(*) FILTER (WHERE clicks > 0) AS clicking, count(*) FILTER (WHERE orders > 0) AS ordering,
             count(*) FILTER (WHERE pays > 0) AS paying
      FROM s GROUP BY 1)
SELECT *, CASE WHEN clicking > 0 THEN ordering / clicking END AS order_per_click,
          CASE WHEN ordering > 0 THEN paying / ordering END AS pay_per_order
FROM d
"""

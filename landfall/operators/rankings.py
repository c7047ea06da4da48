"""Rankings over landed rows: hot categories, top sessions, keywords, products.

Top-k per group uses ``row_number() <= k`` over a window; Spark turns that
into a partial per-task group limit before the shuffle, so a hot group sends
at most k rows per task to the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.actions import ID_EVENTS_SQL, id_events, valid_id
from landfall.schemas import MISSING_INT
from landfall.settings import shared_dir


def _kind_totals(events: DataFrame, key: str, names: tuple[str, str, str]) -> DataFrame:
    click, order, pay = names
    return events.groupBy(F.col("item_id").alias(key)).agg(
        F.count_if(F.col("kind") == "click").alias(click),
        F.count_if(F.col("kind") == "order").alias(order),
        F.count_if(F.col("kind") == "pay").alias(pay),
    )


def category_counts(landed: DataFrame) -> DataFrame:
    """(category_id, click_count, order_count, pay_count) over all landed rows."""
    return _kind_totals(
        id_events(landed, "category"), "category_id", ("click_count", "order_count", "pay_count")
    )


def top_hot_categories(landed: DataFrame, k: int = 10) -> DataFrame:
    """Categories ranked by clicks, then orders, then pays (descending), then id; top ``k``."""
    order = [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]
    top = category_counts(landed).orderBy(*order).limit(k)
    return top.select(
        "category_id",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "click_count",
        "order_count",
        "pay_count",
    )


def top_sessions_per_category(landed: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """For each category of ``categories`` (a small top-k table), its ``k`` sessions with most clicks."""
    clicks = (
        landed.filter(F.col("session_id").isNotNull() & valid_id(F.col("click_category_id")))
        .join(
            F.broadcast(categories.select(F.col("category_id").alias("click_category_id"))),
            "click_category_id",
        )
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    w = Window.partitionBy("category_id").orderBy(F.col("clicks").desc(), F.col("session_id").asc())
    ranked = clicks.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("category_id", "rank", "session_id", "clicks")


def top_sessions_per_hot_category(landed: DataFrame, k_categories: int = 10, k_sessions: int = 10) -> DataFrame:
    """The ``k_sessions`` sessions that clicked each of the ``k_categories`` hottest categories most."""
    return top_sessions_per_category(landed, top_hot_categories(landed, k_categories), k_sessions)


def search_keyword_top(landed: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` most searched keywords (compared exactly), ties by keyword."""
    counts = (
        landed.filter(F.col("search_keyword").isNotNull() & F.col("dt").isNotNull())
        .groupBy("dt", F.col("search_keyword").alias("keyword"))
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    w = Window.partitionBy("dt").orderBy(F.col("searches").desc(), F.col("keyword").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("dt", "rank", "keyword", "searches")


def product_click_to_pay_rate(landed: DataFrame) -> DataFrame:
    """Per product id: clicks, listed orders and pays, and pays per click."""
    totals = _kind_totals(id_events(landed, "product"), "product_id", ("clicks", "orders", "pays"))
    return totals.select(
        "product_id",
        "clicks",
        "orders",
        "pays",
        F.when(F.col("clicks") > 0, F.col("pays") / F.col("clicks")).alias("pay_per_click"),
    )


def category_funnel(landed: DataFrame) -> DataFrame:
    """Per category: distinct users who clicked it, ordered it and paid for it."""
    users = landed.filter(valid_id(F.col("user_id")))
    events = id_events(users, "category", carry=["user_id"]).filter(
        F.col("item_id") != MISSING_INT
    )
    # distinct (category, kind, user) first: the key spreads a hot user or a hot
    # category over many tasks, and the final count is map-side combined.
    distinct = events.select("item_id", "kind", "user_id").distinct()
    return distinct.groupBy(F.col("item_id").alias("category_id")).agg(
        F.count_if(F.col("kind") == "click").alias("click_users"),
        F.count_if(F.col("kind") == "order").alias("order_users"),
        F.count_if(F.col("kind") == "pay").alias("pay_users"),
    )


def keyword_heavy_hitters(landed: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Keywords with at least ``threshold`` of all searches, with their search counts.

    Counts are exact (a hash aggregate with map-side combine). The per-keyword
    counts are checkpointed once, so the raw rows are read a single time; the
    total N is a scalar summed from that much smaller table, and the cut is a
    plain filter on it.
    """
    shared_dir(landed.sparkSession)
    searches = landed.filter(F.col("search_keyword").isNotNull())
    counts = (
        searches.groupBy(F.col("search_keyword").alias("keyword"))
        .agg(F.count(F.lit(1)).alias("approx_searches"))
        .checkpoint(eager=True)
    )
    total = counts.agg(F.sum("approx_searches")).first()[0] or 0
    return counts.filter(F.col("approx_searches") >= F.lit(threshold * total))


# --- reference SQL (DuckDB) over a view ``landed`` of landed rows -----------------------

_CATEGORY_COUNTS_SQL = f"""
SELECT item_id AS category_id,
       count(*) FILTER (WHERE kind = 'click') AS click_count,
       count(*) FILTER (WHERE kind = 'order') AS order_count,
       count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM ({ID_EVENTS_SQL}) WHERE id_type = 'category' GROUP BY item_id
"""

TOP_HOT_CATEGORIES_SQL = f"""
SELECT category_id, CAST(rank AS INTEGER) AS rank, click_count, order_count, pay_count FROM (
  SELECT *, row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS rank
  FROM ({_CATEGORY_COUNTS_SQL})
) WHERE rank <= 10
"""

TOP_SESSIONS_PER_HOT_CATEGORY_SQL = f"""
WITH hot AS (SELECT category_id FROM ({TOP_HOT_CATEGORIES_SQL})),
clicks AS (
  SELECT click_category_id AS category_id, session_id, count(*) AS clicks FROM landed
  WHERE session_id IS NOT NULL AND click_category_id IN (SELECT category_id FROM hot)
  GROUP BY 1, 2
)
SELECT category_id, CAST(rank AS INTEGER) AS rank, session_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, session_id) AS rank FROM clicks
) WHERE rank <= 10
"""

SEARCH_KEYWORD_TOP_SQL = """
SELECT dt, CAST(rank AS INTEGER) AS rank, keyword, searches FROM (
  SELECT dt, keyword, searches, row_number() OVER (PARTITION BY dt ORDER BY searches DESC, keyword) AS rank
  FROM (SELECT dt, search_keyword AS keyword, count(*) AS searches FROM landed
        WHERE search_keyword IS NOT NULL AND dt IS NOT NULL GROUP BY 1, 2)
) WHERE rank <= 10
"""

PRODUCT_CLICK_TO_PAY_RATE_SQL = f"""
SELECT item_id AS product_id,
       count(*) FILTER (WHERE kind = 'click') AS clicks,
       count(*) FILTER (WHERE kind = 'order') AS orders,
       count(*) FILTER (WHERE kind = 'pay') AS pays,
       CASE WHEN count(*) FILTER (WHERE kind = 'click') > 0
            THEN count(*) FILTER (WHERE kind = 'pay') / count(*) FILTER (WHERE kind = 'click') END AS pay_per_click
FROM ({ID_EVENTS_SQL}) WHERE id_type = 'product' GROUP BY item_id
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT item_id AS category_id,
       count(DISTINCT user_id) FILTER (WHERE kind = 'click') AS click_users,
       count(DISTINCT user_id) FILTER (WHERE kind = 'order') AS order_users,
       count(DISTINCT user_id) FILTER (WHERE kind = 'pay') AS pay_users
FROM ({ID_EVENTS_SQL}) WHERE id_type = 'category' AND user_id IS NOT NULL AND user_id <> -1
GROUP BY item_id
"""

APPROX_KEYWORD_HEAVY_HITTERS_SQL = """
SELECT search_keyword AS keyword, count(*) AS approx_searches FROM landed
WHERE search_keyword IS NOT NULL GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM landed WHERE search_keyword IS NOT NULL)
"""

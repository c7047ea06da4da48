"""Ordered products that were not paid for in time, from events stored batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.actions import EXPLODE_ORDER_PAY_IDS_SQL, explode_order_pay_ids, valid_id

PAY_WITHIN_MS = 86_400_000


def order_events(rows: DataFrame) -> DataFrame:
    """A batch's distinct orders and pays of products, and the time of its latest action."""
    known = rows.filter((F.col("action_time_ms") >= 0) & valid_id(F.col("user_id")))
    items = explode_order_pay_ids(known, carry=["user_id", "action_time_ms"]).filter(
        (F.col("id_type") == "product") & valid_id(F.col("item_id"))
    )
    events = items.select("kind", "user_id", F.col("item_id").alias("product_id"), F.col("action_time_ms").alias("ms")).distinct()
    latest = known.agg(F.max("action_time_ms").alias("ms")).select(F.lit("latest").alias("kind"), "ms")
    return events.unionByName(latest, allowMissingColumns=True)


def unpaid_orders(events: DataFrame, within_ms: int = PAY_WITHIN_MS) -> DataFrame:
    """Orders (user_id, product_id, ordered_ms) whose time to pay has passed without a pay.

    All events stored so far are judged, so a pay that arrives late withdraws its order.
    An order's pay lies in its own period of ``within_ms`` or in the next one, so pays
    count for two periods, and a user's periods are looked at apart.
    """
    latest = events.filter("kind = 'latest'").agg(F.max("ms")).first()[0]
    period = F.call_function("div", F.col("ms"), F.lit(within_ms))
    periods = F.when(F.col("kind") == "pay", F.array(period, period - 1)).otherwise(F.array(period))
    placed = events.filter("kind <> 'latest'").distinct().withColumn("period", F.explode(periods))
    # RANGE takes in a pay at the very time of the order
    later = Window.partitionBy("user_id", "product_id", "period").orderBy("ms").rangeBetween(0, within_ms)
    pays = F.count(F.when(F.col("kind") == "pay", 1)).over(later)
    return (
        placed.withColumn("pays", pays)
        .filter((F.col("kind") == "order") & (F.col("pays") == 0) & (F.col("ms") + within_ms <= F.lit(latest)))
        .select("user_id", "product_id", F.col("ms").alias("ordered_ms"))
    )


# Reference SQL (DuckDB) over a view ``landed`` of landed rows.
UNPAID_ORDERS_SQL = f"""
WITH items AS (SELECT DISTINCT kind, user_id, item_id, action_time_ms AS ms FROM ({EXPLODE_ORDER_PAY_IDS_SQL})
               WHERE id_type = 'product' AND item_id <> -1 AND user_id <> -1 AND action_time_ms >= 0)
SELECT user_id, item_id AS product_id, ms AS ordered_ms FROM items o
WHERE kind = 'order' AND ms + 86400000 <= (SELECT max(action_time_ms) FROM landed WHERE user_id <> -1)
  AND NOT EXISTS (SELECT 1 FROM items p WHERE p.kind = 'pay' AND p.user_id = o.user_id AND p.item_id = o.item_id
                  AND p.ms BETWEEN o.ms AND o.ms + 86400000)
"""

"""Action kinds and the id lists of order and pay actions, over landed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.id_lists import ID_LISTS, parse_id_list
from landfall.schemas import MISSING_INT


def is_search() -> Column:
    return F.col("search_keyword").isNotNull()


def is_click() -> Column:
    return F.col("click_category_id").isNotNull() & (F.col("click_category_id") != MISSING_INT)


def is_order() -> Column:
    return F.col("order_category_ids").isNotNull()


def is_pay() -> Column:
    return F.col("pay_category_ids").isNotNull()


def kind_counts() -> list[Column]:
    """searches, clicks, orders and pays: counts of rows of each kind in a group."""
    return [
        F.count_if(is_search()).alias("searches"),
        F.count_if(is_click()).alias("clicks"),
        F.count_if(is_order()).alias("orders"),
        F.count_if(is_pay()).alias("pays"),
    ]


def valid_id(c: Column) -> Column:
    """An id other than null and -1."""
    return c.isNotNull() & (c != MISSING_INT)


def explode_order_pay_ids(landed: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per valid item of the four order / pay id lists.

    Columns: ``carry`` (default session_id, user_id, action_time_ms, dt), kind
    ('order' / 'pay'), id_type ('category' / 'product'), item_id and its 1-based
    position in its list (invalid items keep their place).
    """
    carry = carry if carry is not None else ["session_id", "user_id", "action_time_ms", "dt"]
    lists = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.lit(id_type).alias("id_type"),
                parse_id_list(F.col(col)).alias("ids"),
            )
            for col, kind, id_type in ID_LISTS
        ]
    )
    per_list = landed.select(*carry, F.explode(lists).alias("l")).filter(F.col("l.ids").isNotNull())
    items = per_list.select(
        *carry,
        F.col("l.kind").alias("kind"),
        F.col("l.id_type").alias("id_type"),
        F.posexplode(F.col("l.ids")).alias("pos", "item_id"),
    )
    return items.filter(F.col("item_id").isNotNull()).select(
        *carry, "kind", "id_type", "item_id", (F.col("pos") + 1).cast("int").alias("position")
    )


def id_events(landed: DataFrame, id_type: str, carry: list[str] | None = None) -> DataFrame:
    """Long table (carry..., kind, item_id) of clicks and listed order / pay ids of one id type.

    id_type 'category' uses click_category_id, 'product' click_product_id.
    Null and -1 are dropped.
    """
    carry = carry or []
    click_col = F.col("click_category_id" if id_type == "category" else "click_product_id")
    clicks = landed.filter(valid_id(click_col)).select(
        *carry, F.lit("click").alias("kind"), click_col.alias("item_id")
    )
    listed = explode_order_pay_ids(landed, carry=carry).filter(
        (F.col("id_type") == id_type) & valid_id(F.col("item_id"))
    )
    return clicks.unionByName(listed.select(*carry, "kind", "item_id"))


# --- reference SQL (DuckDB) over a view ``landed`` of landed rows -----------------------

EXPLODE_ORDER_PAY_IDS_SQL = """
WITH lists AS (
  SELECT session_id, user_id, action_time_ms, dt, 'order' AS kind, 'category' AS id_type, order_category_ids AS ids
  FROM landed WHERE order_category_ids IS NOT NULL
  UNION ALL
  SELECT session_id, user_id, action_time_ms, dt, 'order', 'product', order_product_ids FROM landed WHERE order_product_ids IS NOT NULL
  UNION ALL
  SELECT session_id, user_id, action_time_ms, dt, 'pay', 'category', pay_category_ids FROM landed WHERE pay_category_ids IS NOT NULL
  UNION ALL
  SELECT session_id, user_id, action_time_ms, dt, 'pay', 'product', pay_product_ids FROM landed WHERE pay_product_ids IS NOT NULL
), items AS (
  SELECT session_id, user_id, action_time_ms, dt, kind, id_type,
         trim(unnest(string_split(ids, ','))) AS item,
         unnest(generate_series(1, len(string_split(ids, ',')))) AS position
  FROM lists
)
SELECT session_id, user_id, action_time_ms, dt, kind, id_type, CAST(item AS INTEGER) AS item_id,
       CAST(position AS INTEGER) AS position
FROM items
WHERE regexp_full_match(item, '[+-]?[0-9]+') AND TRY_CAST(item AS INTEGER) IS NOT NULL
"""

# (kind, id_type, item_id) events: clicks plus listed order / pay ids, null and -1 dropped.
ID_EVENTS_SQL = f"""
SELECT 'click' AS kind, 'category' AS id_type, click_category_id AS item_id, user_id, session_id FROM landed
WHERE click_category_id IS NOT NULL AND click_category_id <> -1
UNION ALL
SELECT 'click', 'product', click_product_id, user_id, session_id FROM landed
WHERE click_product_id IS NOT NULL AND click_product_id <> -1
UNION ALL
SELECT kind, id_type, item_id, user_id, session_id FROM ({EXPLODE_ORDER_PAY_IDS_SQL}) WHERE item_id <> -1
"""

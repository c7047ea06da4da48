"""Joins of landed rows with the city and product lookups.

Landed rows are aggregated before they meet a lookup wherever the result
allows it, so the join sees one row per id instead of one per action. The
lookups are broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.id_lists import valid_ids
from landfall.operators.actions import kind_counts, valid_id
from landfall.settings import maybe_broadcast


def enrich_actions_with_lookups(landed: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """Every landed row with city name and area (by city_id) and product name and seller
    type (by click_product_id); null where no lookup row matches."""
    city = cities.select(
        F.col("city_id").cast("int").alias("_city"), "city_name", "area"
    )
    product = products.select(
        F.col("product_id").cast("int").alias("_product"), "product_name", "seller_type"
    )
    out = landed.join(maybe_broadcast(city), F.col("city_id") == F.col("_city"), "left").join(
        maybe_broadcast(product), F.col("click_product_id") == F.col("_product"), "left"
    )
    return out.drop("_city", "_product")


def city_action_counts(landed: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city of the lookup: actions and actions of each kind (zeros for idle cities)."""
    counts = landed.groupBy("city_id").agg(F.count(F.lit(1)).alias("actions"), *kind_counts())
    city = cities.select(F.col("city_id").cast("int").alias("city_id"), "city_name", "area")
    out = city.join(counts, "city_id", "left")
    counted = ("actions", "searches", "clicks", "orders", "pays")
    return out.select(
        "city_id",
        "city_name",
        "area",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counted],
    )


def seller_type_click_share(landed: DataFrame, products: DataFrame) -> DataFrame:
    """Clicks on known products split by seller type, with distinct products and share."""
    per_product = landed.filter(valid_id(F.col("click_product_id"))).groupBy(
        F.col("click_product_id").alias("product_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    prod = products.select(F.col("product_id").cast("int").alias("product_id"), "seller_type")
    joined = prod.join(per_product, "product_id", "left")
    by_type = joined.groupBy("seller_type").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("clicks"),
        F.count("n").alias("products"),
    )
    total = F.sum("clicks").over(Window.partitionBy())
    return by_type.select(
        "seller_type",
        "clicks",
        "products",
        F.when(total > 0, F.col("clicks") / total).otherwise(F.lit(0.0)).alias("share"),
    )


def _percent_tenths(part, whole):
    # Share in tenths of a percent, rounded half up, in exact integer arithmetic.
    return F.call_function("div", part * 2000 + whole, whole * 2)


def _percent_text(part, whole):
    tenths = _percent_tenths(part, whole)
    return F.concat(
        F.call_function("div", tenths, F.lit(10)).cast("string"),
        F.lit("."),
        (tenths % 10).cast("string"),
        F.lit("%"),
    )


def area_top_clicked_products(
    landed: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3, named_cities: int = 2
) -> DataFrame:
    """Per area, the ``k`` most clicked products with the click share of their leading cities."""
    clicks = landed.filter(valid_id(F.col("click_product_id")) & F.col("city_id").isNotNull()).groupBy(
        "city_id", F.col("click_product_id").alias("product_id")
    ).agg(F.count(F.lit(1)).alias("n"))
    city = cities.select(F.col("city_id").cast("int").alias("city_id"), "city_name", "area")
    prod = products.select(F.col("product_id").cast("int").alias("product_id"), "product_name")
    known = clicks.join(maybe_broadcast(city), "city_id").join(maybe_broadcast(prod), "product_id")

    per_product = known.groupBy("area", "product_id", "product_name").agg(F.sum("n").alias("clicks"))
    w = Window.partitionBy("area").orderBy(F.col("clicks").desc(), F.col("product_id").asc())
    top = per_product.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)

    cw = Window.partitionBy("area", "product_id").orderBy(F.col("n").desc(), F.col("city_id").asc())
    city_rows = known.join(top.select("area", "product_id", "clicks"), ["area", "product_id"]).withColumn(
        "city_rank", F.row_number().over(cw)
    )
    parts = city_rows.withColumn(
        "label", F.when(F.col("city_rank") <= named_cities, F.col("city_name")).otherwise(F.lit("others"))
    ).withColumn("slot", F.least(F.col("city_rank"), F.lit(named_cities + 1)))
    grouped = parts.groupBy("area", "product_id", "slot", "label", "clicks").agg(F.sum("n").alias("part"))
    texts = grouped.withColumn(
        "text", F.concat(F.col("label"), F.lit(" "), _percent_text(F.col("part"), F.col("clicks")))
    )
    remark = texts.groupBy("area", "product_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("slot", "text"))), lambda s: s["text"]), ", "
        ).alias("city_remark")
    )
    return top.join(remark, ["area", "product_id"]).select(
        "area", "rank", "product_id", "product_name", "clicks", "city_remark"
    )


def orphan_lookup_ids(landed: DataFrame, cities: DataFrame, products: DataFrame) -> DataFrame:
    """City and product ids referenced by landed rows but missing from the lookups.

    Each row contributes its distinct references once; references are counted
    per id first and only the (small) per-id table meets the lookups.
    """
    product_refs = F.array_distinct(
        F.concat(
            F.array(F.col("click_product_id")),
            valid_ids(F.col("order_product_ids")),
            valid_ids(F.col("pay_product_ids")),
        )
    )
    refs = landed.select(
        F.col("city_id").alias("city"), product_refs.alias("products")
    )
    city_refs = refs.filter(valid_id(F.col("city"))).groupBy(F.col("city").alias("id")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    prod_refs = (
        refs.select(F.explode("products").alias("id"))
        .filter(valid_id(F.col("id")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known_city = cities.select(F.col("city_id").cast("int").alias("id"))
    known_prod = products.select(F.col("product_id").cast("int").alias("id"))
    missing_city = city_refs.join(known_city, "id", "left_anti").select(F.lit("city").alias("id_type"), "id", "rows")
    missing_prod = prod_refs.join(known_prod, "id", "left_anti").select(F.lit("product").alias("id_type"), "id", "rows")
    return missing_city.unionByName(missing_prod)


# --- reference SQL (DuckDB) over views ``landed``, ``city_info`` and ``product_info`` ----

ENRICH_ACTIONS_WITH_LOOKUPS_SQL = """
SELECT l.*, c.city_name, c.area, p.product_name, p.seller_type
FROM landed l LEFT JOIN city_info c ON l.city_id = c.city_id
LEFT JOIN product_info p ON l.click_product_id = p.product_id
"""

CITY_ACTION_COUNTS_SQL = """
SELECT CAST(c.city_id AS INTEGER) AS city_id, c.city_name, c.area,
       count(l.city_id) AS actions,
       count(*) FILTER (WHERE l.search_keyword IS NOT NULL) AS searches,
       count(*) FILTER (WHERE l.click_category_id IS NOT NULL AND l.click_category_id <> -1) AS clicks,
       count(*) FILTER (WHERE l.order_category_ids IS NOT NULL) AS orders,
       count(*) FILTER (WHERE l.pay_category_ids IS NOT NULL) AS pays
FROM city_info c LEFT JOIN landed l ON l.city_id = c.city_id
GROUP BY 1, 2, 3
"""

SELLER_TYPE_CLICK_SHARE_SQL = """
WITH clicks AS (SELECT p.seller_type, p.product_id, count(l.click_product_id) AS n
                FROM product_info p LEFT JOIN landed l ON l.click_product_id = p.product_id GROUP BY 1, 2)
SELECT seller_type, sum(n) AS clicks, count(*) FILTER (WHERE n > 0) AS products,
       CASE WHEN sum(sum(n)) OVER () > 0 THEN sum(n) / sum(sum(n)) OVER () ELSE 0.0 END AS share
FROM clicks GROUP BY seller_type
"""

ORPHAN_LOOKUP_IDS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, * FROM landed),
items AS (
  SELECT rid, trim(unnest(string_split(order_product_ids, ','))) AS item FROM r WHERE order_product_ids IS NOT NULL
  UNION ALL
  SELECT rid, trim(unnest(string_split(pay_product_ids, ','))) FROM r WHERE pay_product_ids IS NOT NULL
),
prod AS (
  SELECT rid, click_product_id AS id FROM r
  UNION
  SELECT rid, TRY_CAST(item AS INTEGER) FROM items WHERE regexp_full_match(item, '[+-]?[0-9]+')
)
SELECT 'city' AS id_type, city_id AS id, count(*) AS rows FROM landed
WHERE city_id <> -1 AND city_id NOT IN (SELECT city_id FROM city_info) GROUP BY city_id
UNION ALL
SELECT 'product', id, count(*) FROM prod
WHERE id IS NOT NULL AND id <> -1 AND id NOT IN (SELECT product_id FROM product_info) GROUP BY id
"""

AREA_TOP_CLICKED_PRODUCTS_SQL = """
WITH k AS (
  SELECT c.area, c.city_id, c.city_name, p.product_id, p.product_name, count(*) AS n
  FROM landed l JOIN city_info c ON l.city_id = c.city_id JOIN product_info p ON l.click_product_id = p.product_id
  WHERE l.click_product_id <> -1 GROUP BY 1, 2, 3, 4, 5),
prod AS (SELECT area, product_id, product_name, sum(n) AS clicks,
                row_number() OVER (PARTITION BY area ORDER BY sum(n) DESC, product_id) AS rank
         FROM k GROUP BY 1, 2, 3),
top AS (SELECT * FROM prod WHERE rank <= 3),
ranked AS (SELECT k.*, t.clicks, row_number() OVER (PARTITION BY k.area, k.product_id ORDER BY n DESC, city_id) AS cr
           FROM k JOIN top t USING (area, product_id)),
parts AS (SELECT area, product_id, least(cr, 3) AS slot, CASE WHEN cr <= 2 THEN city_name ELSE 'others' END AS label,
                 sum(n) AS part, any_value(clicks) AS clicks
          FROM ranked GROUP BY 1, 2, 3, 4),
texts AS (SELECT area, product_id, slot,
                 label || ' ' || CAST((part * 2000 + clicks) // (clicks * 2) // 10 AS VARCHAR) || '.'
                 || CAST((part * 2000 + clicks) // (clicks * 2) % 10 AS VARCHAR) || '%' AS text
          FROM parts)
SELECT t.area, CAST(t.rank AS INTEGER) AS rank, CAST(t.product_id AS INTEGER) AS product_id, t.product_name, t.clicks,
       string_agg(x.text, ', ' ORDER BY x.slot) AS city_remark
FROM top t JOIN texts x USING (area, product_id)
GROUP BY 1, 2, 3, 4, 5
"""

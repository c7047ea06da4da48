"""Collapsing duplicate landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.schemas import LANDED_COLUMNS


def dedupe_landed_actions(landed: DataFrame) -> DataFrame:
    """One row per distinct landed row (nulls equal), with its number of copies.

    A hash aggregate on all 14 columns; copies are combined map-side, so a
    value repeated very often never reaches one task in full.
    """
    return landed.groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# Reference SQL (DuckDB) over a view ``landed`` of landed rows.
DEDUPE_LANDED_ACTIONS_SQL = """
SELECT user_id, session_id, page_id, action_time_ms, search_keyword, click_category_id, click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id, dt, hr,
       count(*) AS copies
FROM landed GROUP BY ALL
"""

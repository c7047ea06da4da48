"""Comma-separated id lists of order and pay actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_ITEM = r"^[+-]?\d+$"
_WHITE_SPACE = " \t\n\r\v\f"

# The four list columns: (column, kind, id type).
ID_LISTS = [
    ("order_category_ids", "order", "category"),
    ("order_product_ids", "order", "product"),
    ("pay_category_ids", "pay", "category"),
    ("pay_product_ids", "pay", "product"),
]


def id_item(item: Column) -> Column:
    """Integer of one trimmed list item, null when it is not a decimal integer in INT range."""
    t = F.trim(item, F.lit(_WHITE_SPACE))
    return F.when(t.rlike(_INT_ITEM), t.try_cast("int"))


def parse_id_list(ids: Column) -> Column:
    """ARRAY<INT> of a comma-separated list, invalid items as null (positions kept)."""
    return F.transform(F.split(ids, ",", -1), id_item)


def valid_ids(ids: Column) -> Column:
    """ARRAY<INT> of the valid items of a list, in order, repeats kept; empty for null."""
    return F.coalesce(
        F.filter(parse_id_list(ids), lambda x: x.isNotNull()), F.array().cast("array<int>")
    )

"""Column names and schemas of the clickstream data model.

A user action travels through three shapes:

* the raw action log: 13 tab-separated text fields per line;
* the action message: one JSON object with the 13 normalised fields;
* the landed table: 12 data columns plus the ``dt`` / ``hr`` partition strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field order of a raw log line.
LOG_FIELDS = [
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]

# Epoch-millisecond time fields.
TIME_FIELDS = ["date", "action_time"]

# Integer fields; -1 stands for "none".
INT_FIELDS = ["user_id", "page_id", "click_category_id", "click_product_id", "city_id"]

# Free-text fields, kept as nullable strings.
TEXT_FIELDS = [
    "session_id",
    "search_keyword",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
]

# Key order of an encoded message: times, then text, then integers.
MESSAGE_KEYS = [*TIME_FIELDS, *TEXT_FIELDS, *INT_FIELDS]

# Integer value that marks a missing or invalid integer.
MISSING_INT = -1

# Tokens that a text-file reader treats as a missing value (the default NA
# strings of the pandas CSV reader, which produced the original messages).
MISSING_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
]

# The 12 data columns of the landed table, in order.
LANDED_DATA_COLUMNS = [
    "user_id",
    "session_id",
    "page_id",
    "action_time_ms",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
]
PARTITION_COLUMNS = ["dt", "hr"]
LANDED_COLUMNS = [*LANDED_DATA_COLUMNS, *PARTITION_COLUMNS]


def _type_of(name: str) -> T.DataType:
    if name in TIME_FIELDS or name == "action_time_ms":
        return T.LongType()
    if name in INT_FIELDS:
        return T.IntegerType()
    return T.StringType()


# Typed action row (normalised log row, or decoded message), in log order.
ACTION_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in LOG_FIELDS])

# All-text view of a log line's 13 fields.
LOG_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_FIELDS])

# A message read field by field as raw JSON text, before type conversion.
MESSAGE_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MESSAGE_KEYS])

# The landed table, partition columns kept as strings on read.
LANDED_SCHEMA = T.StructType(
    [T.StructField(c, _type_of(c)) for c in LANDED_DATA_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in PARTITION_COLUMNS]
)

# The topic as a table (one row per message), as a Kafka-style source yields it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# Raw log lines, keyed by file and 1-based line number.
LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("seller_type", T.StringType()),
    ]
)

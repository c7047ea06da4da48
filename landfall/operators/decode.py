"""Topic messages → typed action rows → landed rows.

All functions are row-wise (no shuffle) and work on batch and streaming
DataFrames alike, so the streaming ingest and the batch backfill share them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.messages import decodes, is_tombstone, raw_fields, read_message, typed_columns
from landfall.functions.times import event_time, partition_dt, partition_hr
from landfall.schemas import (
    INT_FIELDS,
    LANDED_DATA_COLUMNS,
    MESSAGE_KEYS,
    TIME_FIELDS,
)

MESSAGE_KEY = ["msg_partition", "msg_offset"]


def without_tombstones(topic: DataFrame) -> DataFrame:
    """Messages whose value is neither null nor empty."""
    return topic.filter(~is_tombstone(F.col("msg_value")))


def _parsed(topic: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and the parsed message, as ``message``.

    The parse is a generator's output. Spark copies an expression into every filter that
    reads it, once for each field, but moves no filter below the generator that it reads:
    so each value is parsed once, whatever is asked of its fields later.
    """
    return topic.select(*keep, F.explode(F.array(read_message(F.col("msg_value")))).alias("message"))


def decode_actions(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed action row per non-tombstone message, plus the ``keep`` columns."""
    keep = MESSAGE_KEY if keep is None else keep
    parsed = _parsed(without_tombstones(topic), keep)
    raw = parsed.select(*keep, raw_fields(F.col("message"), strict=True).alias("raw_fields"))
    return raw.select(*keep, *typed_columns(F.col("raw_fields")))


def landing_columns(keep: list[str] | None = None) -> list[Column]:
    """The 12 landed data columns of a decoded row: action_time renamed, date dropped."""
    # No date is less than the least long, so this is action_time; but it reads date, whose
    # conversion would be pruned with the column, and a bad date must fail the job.
    time = F.when(F.col("date") < F.lit(-(2**63)), None).otherwise(F.col("action_time")).alias("action_time_ms")
    cols = [time if c == "action_time_ms" else F.col(c) for c in LANDED_DATA_COLUMNS]
    return [*(keep or []), *cols]


def project_landing(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed data columns of decoded rows, keeping the ``keep`` columns in front."""
    return decoded.select(*landing_columns(keep))


def with_partitions(landed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Adds dt and hr, the day and hour of action_time_ms (truncated to seconds) in ``tz``."""
    ms = F.col("action_time_ms")
    return landed.withColumn("dt", partition_dt(ms, tz)).withColumn("hr", partition_hr(ms, tz))


def landed_rows(topic: DataFrame, tz: str = "UTC", keep: list[str] | None = None) -> DataFrame:
    """The rows the ingest lands for a topic: decoded, projected, dt and hr derived."""
    keep = keep or []
    decoded = decode_actions(topic, keep=keep)
    return with_partitions(project_landing(decoded, keep), tz)


def stamp_processing_time(decoded: DataFrame) -> DataFrame:
    """Adds proc_time, the time of processing: one value per query (or micro-batch)."""
    return decoded.withColumn("proc_time", F.current_timestamp())


def epoch_millis_to_time(decoded: DataFrame) -> DataFrame:
    """Adds event_time, the instant of action_time truncated toward zero to whole seconds."""
    return decoded.withColumn("event_time", event_time(F.col("action_time")))


def derive_dt_hr(decoded: DataFrame, tz: str = "UTC") -> DataFrame:
    """Adds dt and hr of action_time, seen in ``tz``; never taken from the date field."""
    ms = F.col("action_time")
    return decoded.withColumn("dt", partition_dt(ms, tz)).withColumn("hr", partition_hr(ms, tz))


# --- message validation --------------------------------------------------------------


def _sorted_distinct(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(arr))


def validate_messages(topic: DataFrame) -> DataFrame:
    """Per message: tombstone, missing / unknown / converted keys, and malformed.

    Works on the JSON value as a VARIANT, which keeps each value's JSON type, so
    numbers with a fraction or exponent and numeric strings can be told apart
    from plain integers (it refuses objects that repeat a key; their converted keys are
    not listed). Malformed is what :func:`decode_actions` refuses. The message's own columns are carried along, so
    malformed messages can be quarantined from the report without a join.
    """
    text, message = F.col("msg_value").cast("string"), F.col("message")
    tomb, good = message["tombstone"], decodes(message)
    shape = F.struct(
        F.try_parse_json(text).alias("typed"),
        F.json_object_keys(text).alias("keys"),
        F.from_json(text, "map<string,string>").alias("written"),  # a VARIANT holds 5.0 as 5
    )
    # a generator's output as well, so that no key parses the value anew
    shaped = _parsed(topic, topic.columns).select("*", F.explode(F.array(shape)).alias("shape"))
    parsed, written = F.col("shape.typed"), F.col("shape.written")
    is_object = ~tomb & raw_fields(message).isNotNull()
    keys = F.when(is_object, F.col("shape.keys"))
    declared = F.array(*[F.lit(k) for k in MESSAGE_KEYS])

    converted = []
    for name in (*TIME_FIELDS, *INT_FIELDS):
        kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
        fraction = F.contains(F.try_element_at(written, F.lit(name)), F.lit("."))
        whole = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
        numeric = whole | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        converted.append(F.when((kind == "STRING") | (numeric & ~whole) | (whole & fraction), F.lit(name)))
    of_object = lambda names: F.when(is_object, _sorted_distinct(names)).otherwise(F.array().cast("array<string>"))
    return shaped.select(
        *MESSAGE_KEY,
        tomb.alias("tombstone"),
        of_object(F.array_except(declared, keys)).alias("missing_keys"),
        of_object(F.array_except(keys, declared)).alias("unknown_keys"),
        of_object(F.filter(F.array(*converted), F.isnotnull)).alias("converted_keys"),
        (~tomb & ~good).alias("malformed"),
        *[c for c in topic.columns if c not in MESSAGE_KEY],
    )


def _judged(topic: DataFrame, good: bool) -> DataFrame:
    accepted = F.col("message.tombstone") | decodes(F.col("message"))
    return _parsed(topic, topic.columns).filter(accepted if good else ~accepted).select(*topic.columns)


def well_formed(topic: DataFrame) -> DataFrame:
    """The messages that decode, tombstones included, with the topic's columns."""
    return _judged(topic, True)


def malformed(topic: DataFrame) -> DataFrame:
    """The messages that do not decode, unchanged."""
    return _judged(topic, False)


# --- reference SQL (DuckDB) ------------------------------------------------------------
# Plain SQL statements of what the decoding and landing compute, over a view
# ``action_messages`` of the topic table. Numbers in JSON go through a double
# and are truncated toward zero; dt / hr come from action_time truncated to
# whole seconds, in UTC.

_SQL_NUM = "CAST(trunc(CAST(json_extract_string(v, '$.{k}') AS DOUBLE)) AS {t})"

DECODED_MESSAGES_SQL = (
    "SELECT msg_partition, msg_offset, msg_ts, "
    + _SQL_NUM.format(k="date", t="BIGINT") + " AS date, "
    + _SQL_NUM.format(k="user_id", t="INTEGER") + " AS user_id, "
    + "json_extract_string(v, '$.session_id') AS session_id, "
    + _SQL_NUM.format(k="page_id", t="INTEGER") + " AS page_id, "
    + _SQL_NUM.format(k="action_time", t="BIGINT") + " AS action_time, "
    + "json_extract_string(v, '$.search_keyword') AS search_keyword, "
    + _SQL_NUM.format(k="click_category_id", t="INTEGER") + " AS click_category_id, "
    + _SQL_NUM.format(k="click_product_id", t="INTEGER") + " AS click_product_id, "
    + "json_extract_string(v, '$.order_category_ids') AS order_category_ids, "
    + "json_extract_string(v, '$.order_product_ids') AS order_product_ids, "
    + "json_extract_string(v, '$.pay_category_ids') AS pay_category_ids, "
    + "json_extract_string(v, '$.pay_product_ids') AS pay_product_ids, "
    + _SQL_NUM.format(k="city_id", t="INTEGER") + " AS city_id "
    + "FROM (SELECT msg_partition, msg_offset, msg_ts, decode(msg_value) AS v FROM action_messages "
    + "WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0)"
)

_SQL_SECONDS = "make_timestamp(CAST(trunc(action_time / 1000.0) AS BIGINT) * 1000000)"

LANDED_ROWS_SQL = (
    "SELECT user_id, session_id, page_id, action_time AS action_time_ms, search_keyword, "
    "click_category_id, click_product_id, order_category_ids, order_product_ids, "
    "pay_category_ids, pay_product_ids, city_id, "
    f"strftime({_SQL_SECONDS}, '%Y-%m-%d') AS dt, strftime({_SQL_SECONDS}, '%H') AS hr "
    f"FROM ({DECODED_MESSAGES_SQL})"
)

DECODE_ACTION_JSON_SQL = (
    "SELECT msg_partition, msg_offset, date, user_id, session_id, page_id, action_time, search_keyword, "
    "click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, "
    f"pay_product_ids, city_id FROM ({DECODED_MESSAGES_SQL})"
)

PROJECT_LANDING_COLUMNS_SQL = (
    "SELECT msg_partition, msg_offset, user_id, session_id, page_id, action_time AS action_time_ms, "
    "search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, "
    f"pay_category_ids, pay_product_ids, city_id FROM ({DECODED_MESSAGES_SQL})"
)

DERIVE_DT_HR_SQL = (
    f"SELECT msg_partition, msg_offset, strftime({_SQL_SECONDS}, '%Y-%m-%d') AS dt, "
    f"strftime({_SQL_SECONDS}, '%H') AS hr FROM ({DECODED_MESSAGES_SQL})"
)

EPOCH_MILLIS_TO_TIME_SQL = (
    "SELECT msg_partition, msg_offset, "
    "to_timestamp(CAST(trunc(action_time / 1000.0) AS BIGINT)) AS event_time "
    f"FROM ({DECODED_MESSAGES_SQL})"
)

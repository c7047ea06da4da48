"""JSON encoding and decoding of action messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.numbers import strict_number, truncate_number
from landfall.schemas import (
    INT_FIELDS,
    LOG_FIELDS,
    MESSAGE_KEYS,
    MESSAGE_TEXT_SCHEMA,
    TIME_FIELDS,
)

# Keep null fields as JSON null instead of leaving the key out.
_ENCODE_OPTIONS = {"ignoreNullFields": "false"}
# Only JSON itself: no single quotes, no NaN.
_DECODE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A message value is read as a part of this object, next to a checksum of it.
_CHECKED_SCHEMA = T.StructType([T.StructField("object", MESSAGE_TEXT_SCHEMA), T.StructField("check", T.StringType())])


def encode_action(columns: dict[str, Column] | None = None) -> Column:
    """One JSON object (STRING) with all 13 message keys in message key order."""
    cols = columns or {}
    return F.to_json(
        F.struct(*[cols.get(k, F.col(k)).alias(k) for k in MESSAGE_KEYS]), _ENCODE_OPTIONS
    )


def is_tombstone(value: Column) -> Column:
    """True when a message value is null or empty."""
    return value.isNull() | (F.octet_length(value) == 0)


def read_message(value: Column) -> Column:
    """Struct of what :func:`raw_fields` needs to know of a message value: one parse of it
    (``read``), its checksum, and whether it is in UTF-8 and a tombstone.

    Spark's JSON reader stops at the end of the first object. The value is therefore put
    into an object of its own, before a checksum, which is only read if nothing but blanks
    follows the value.
    """
    text, check = value.cast("string"), F.md5(value)
    whole = F.concat(F.lit('{"object":'), text, F.lit(',"check":"'), check, F.lit('"}'))
    read = F.from_json(whole, _CHECKED_SCHEMA, _DECODE_OPTIONS)
    return F.struct(
        read.alias("read"), check.alias("check"), F.is_valid_utf8(text).alias("utf8"), is_tombstone(value).alias("tombstone")
    )


def raw_fields(message: Column, strict: bool = False) -> Column:
    """Struct of the 13 declared keys as raw JSON text (numbers keep their digits); null
    unless the message (from :func:`read_message`) is one JSON object in UTF-8. If
    ``strict``, anything else but a null or empty value fails the job.
    """
    read = message["read"]
    # picked by number: Spark would parse the value for each field anew below a condition
    good = read["object"].isNotNull() & (read["check"] == message["check"]) & message["utf8"]
    place = F.when(good, 1)
    if strict:
        place = place.when(~message["tombstone"], F.raise_error(F.lit("an action message is not one JSON object")).cast("int"))
    return F.get(F.array(F.lit(None).cast(MESSAGE_TEXT_SCHEMA), read["object"]), place.otherwise(0))


def _number_type(name: str) -> str | None:
    return "bigint" if name in TIME_FIELDS else "int" if name in INT_FIELDS else None


def decodes(message: Column) -> Column:
    """True when :func:`decoded_columns` accepts the value of a message from :func:`read_message`."""
    raw = raw_fields(message)
    numbers = [(raw[name], to) for name in MESSAGE_KEYS if (to := _number_type(name))]
    return reduce(Column.__and__, [x.isNull() | truncate_number(x, to).isNotNull() for x, to in numbers], raw.isNotNull())


def decoded_columns(value: Column) -> list[Column]:
    """The 13 typed action columns of a JSON message value, in log field order.

    Keys match by exact name; missing keys and JSON null give null; numbers and
    numeric text convert to the declared integer type, truncated toward zero. Anything
    but one JSON object, and a present value that does not convert, fails the job;
    null and empty values give nulls.
    """
    return typed_columns(raw_fields(read_message(value), strict=True))


def typed_columns(raw: Column) -> list[Column]:
    """The 13 action columns from a struct of raw fields; a value that does not convert fails the job."""
    fields = [(raw[name], _number_type(name), name) for name in LOG_FIELDS]
    return [(strict_number(field, to, name) if to else field).alias(name) for field, to, name in fields]

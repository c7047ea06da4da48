"""Numeric text conversion: lenient for the log, strict for messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.schemas import MISSING_INT

# Decimal number with optional sign, fraction and exponent.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Decimal number without exponent: the integer part can be taken from the text.
_PLAIN = r"^([+-]?)(\d*)(\.\d*)?$"


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def truncate_number(text: Column, to: str = "int") -> Column:
    """Numeric text truncated toward zero to ``to`` ('int' or 'bigint'); null if not a
    number or outside the type's range.

    Plain integers (the common case) convert with one cast. Other plain
    decimals are truncated on the text itself, so no precision is lost; only
    exponent forms go through a double.
    """
    return F.coalesce(text.try_cast(to), _truncate_slow(text, to))


def _truncate_slow(text: Column, to: str) -> Column:
    t = _strip(text)
    sign = F.regexp_extract(t, _PLAIN, 1)
    digits = F.regexp_extract(t, _PLAIN, 2)
    plain = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits)).try_cast(to)
    via_double = t.try_cast("double").try_cast(to)
    return F.when(~t.rlike(NUMBER), F.lit(None).cast(to)).when(
        t.rlike(_PLAIN), plain
    ).otherwise(via_double)


def coerce_int(text: Column) -> Column:
    """Lenient integer of a log field: truncated toward zero, -1 for null, junk or overflow."""
    return F.coalesce(truncate_number(text, "int"), F.lit(MISSING_INT))


def strict_number(raw: Column, to: str, key: str) -> Column:
    """Message value converted to ``to``; the job fails when a present value does not convert."""
    failure = F.raise_error(F.lit(f"action message field '{key}' does not convert to {to}")).cast(to)
    return F.coalesce(raw.try_cast(to), F.when(raw.isNotNull(), F.coalesce(_truncate_slow(raw, to), failure)))


def equals_number(text: Column, target: float) -> Column:
    """True when the text is a number equal to ``target``."""
    t = _strip(text)
    return t.rlike(NUMBER) & (t.try_cast("double") == F.lit(float(target)))

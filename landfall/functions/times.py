"""Date and time functions: parsing log times, event time, and day/hour partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar date with '-' or '/' separators (the same one twice), optionally
# followed by 'T' or a space, hours:minutes, optional seconds and fraction,
# and an optional 'Z' or +hh:mm / -hh:mm offset.
_DATETIME = (
    r"^(\d{4})([-/])(\d{1,2})\2(\d{1,2})"
    r"(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)

def _epoch_ntz() -> Column:
    # The epoch as a TIMESTAMP_NTZ literal (a Python datetime literal would be a
    # zone-aware TIMESTAMP, read in the session time zone).
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _group(text: Column, idx: int) -> Column:
    return F.regexp_extract(text, _DATETIME, idx)


_PLAIN_DATETIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_PLAIN_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _fixed_width(text: Column) -> Column:
    # 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd' (the usual forms): the fields sit
    # at fixed positions, so no capture groups are needed.
    def part(start: int, n: int) -> Column:
        return F.substring(text, start, n).cast("int")

    full = text.rlike(_PLAIN_DATETIME)
    day_only = text.rlike(_PLAIN_DATE)
    zero = F.lit(0)
    second = F.when(full, part(18, 2)).otherwise(zero)
    ts = F.try_make_timestamp(
        part(1, 4),
        part(6, 2),
        part(9, 2),
        F.when(full, part(12, 2)).otherwise(zero),
        F.when(full, part(15, 2)).otherwise(zero),
        second,
        F.lit("UTC"),
    )
    return F.when((full | day_only) & (second < 60), F.unix_seconds(ts) * 1000).cast("bigint")


def parse_epoch_millis(text: Column) -> Column:
    """Epoch milliseconds (BIGINT) of a date or date-time text, or null.

    Without an offset the text is read as UTC. Sub-millisecond fractions are
    rounded down; impossible dates and times, and anything that does not follow
    the pattern, give null. The usual fixed-width forms take a cheap path; the
    rest go through the full pattern.
    """
    return F.coalesce(_fixed_width(text), _parse_general(text))


def _parse_general(text: Column) -> Column:
    ok = text.rlike(_DATETIME)
    year = _group(text, 1).cast("int")
    month = _group(text, 3).cast("int")
    day = _group(text, 4).cast("int")
    hour = F.when(_group(text, 5) != "", _group(text, 5).cast("int")).otherwise(F.lit(0))
    minute = F.when(_group(text, 6) != "", _group(text, 6).cast("int")).otherwise(F.lit(0))
    second = F.when(_group(text, 7) != "", _group(text, 7).cast("int")).otherwise(F.lit(0))
    frac = _group(text, 8)
    millis = F.when(frac != "", F.rpad(F.substring(frac, 1, 3), 3, "0").cast("int")).otherwise(
        F.lit(0)
    )
    offset = _group(text, 9)
    zone = F.when((offset == "") | (offset == "Z"), F.lit("UTC")).otherwise(offset)
    # make_timestamp rolls second 60 over into the next minute; a clock never shows it.
    sec_ok = second < 60
    ts = F.try_make_timestamp(year, month, day, hour, minute, second, zone)
    return F.when(ok & sec_ok & ts.isNotNull(), F.unix_seconds(ts) * 1000 + millis).cast("bigint")


def epoch_seconds(millis: Column) -> Column:
    """Whole seconds of an epoch-millisecond value, truncated toward zero."""
    return _div_1000(millis)


def _div_1000(millis: Column) -> Column:
    # Integral division that truncates toward zero (SQL ``div``), unlike floor
    # division: -1 ms is second 0, so it lands in 1970-01-01 hour 00.
    return F.call_function("div", millis, F.lit(1000))


def event_time(millis: Column) -> Column:
    """Instant (TIMESTAMP) of epoch milliseconds, truncated toward zero to whole seconds."""
    return F.timestamp_seconds(_div_1000(millis))


def local_event_time(millis: Column, tz: str = "UTC") -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) in ``tz`` of the truncated event time.

    Built on TIMESTAMP_NTZ arithmetic so that the session time zone never
    matters.
    """
    utc_wall = F.timestamp_add("SECOND", _div_1000(millis), _epoch_ntz())
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def partition_dt(millis: Column, tz: str = "UTC") -> Column:
    """Partition day 'yyyy-MM-dd' of an epoch-millisecond time, seen in ``tz``."""
    return F.date_format(local_event_time(millis, tz), "yyyy-MM-dd")


def partition_hr(millis: Column, tz: str = "UTC") -> Column:
    """Zero-padded partition hour '00'..'23' of an epoch-millisecond time, seen in ``tz``."""
    return F.date_format(local_event_time(millis, tz), "HH")


def utc_day_of_millis(millis: Column) -> Column:
    """UTC day 'yyyy-MM-dd' of an epoch-millisecond value (not truncated to seconds)."""
    return partition_dt(millis, "UTC")

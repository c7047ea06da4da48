"""Raw action log → typed action rows.

Every function takes a DataFrame of log lines (file_name, line_no, line) and
works row by row with built-in expressions: no shuffle, except the ordered
preview in :func:`head_actions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import coerce_int, equals_number
from landfall.functions.text_fields import field_count, log_text_columns, non_empty_line
from landfall.functions.times import parse_epoch_millis
from landfall.schemas import INT_FIELDS, LOG_FIELDS, MISSING_INT, TEXT_FIELDS, TIME_FIELDS

KEY = ["file_name", "line_no"]


def scan_action_log(lines: DataFrame) -> DataFrame:
    """The 13 fields of every non-empty line as text, missing tokens as null."""
    return lines.filter(non_empty_line(F.col("line"))).select(
        *KEY, *log_text_columns(F.col("line"))
    )


def _typed(name: str):
    c = F.col(name)
    if name in TIME_FIELDS:
        return parse_epoch_millis(c).alias(name)
    if name in INT_FIELDS:
        return coerce_int(c).alias(name)
    return c.alias(name)


def normalize_fields(scanned: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed action columns of scanned text rows: epoch ms, nullable text, -1 integers."""
    return scanned.select(*(keep if keep is not None else KEY), *[_typed(n) for n in LOG_FIELDS])


def normalize_action_log(lines: DataFrame) -> DataFrame:
    """One typed action row per non-empty log line, keyed by file_name and line_no."""
    return normalize_fields(scan_action_log(lines))


def parse_log_times(lines: DataFrame) -> DataFrame:
    """date and action_time of every non-empty line as epoch milliseconds."""
    scanned = scan_action_log(lines)
    return scanned.select(
        *KEY,
        parse_epoch_millis(F.col("date")).alias("date_ms"),
        parse_epoch_millis(F.col("action_time")).alias("action_time_ms"),
    )


def log_text_fields(lines: DataFrame) -> DataFrame:
    """The six free-text fields of every non-empty line, exactly as written."""
    return scan_action_log(lines).select(*KEY, *TEXT_FIELDS)


def log_int_fields(lines: DataFrame) -> DataFrame:
    """The five integer fields of every non-empty line, coerced (-1 for missing or invalid)."""
    scanned = scan_action_log(lines)
    return scanned.select(*KEY, *[coerce_int(F.col(n)).alias(n) for n in INT_FIELDS])


def head_actions(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` normalised rows in file order (file_name, then line_no).

    A top-k over the whole log: each task keeps its own first ``n`` lines and
    only those are merged, so no full sort happens; only they are normalised.
    """
    first = lines.filter(non_empty_line(F.col("line"))).orderBy(*KEY).limit(n)
    return normalize_action_log(first).orderBy(*KEY)


def validate_action_log(lines: DataFrame) -> DataFrame:
    """Non-empty lines that the normaliser had to repair.

    ``fields`` is the number of fields (13 expected); ``bad_fields`` lists, in
    field order, fields whose text is present but invalid: times that do not
    parse, and integers mapped to -1 although their text is not -1.
    """
    scanned = lines.filter(non_empty_line(F.col("line"))).select(
        *KEY, "line", field_count(F.col("line")).alias("fields"), *log_text_columns(F.col("line"))
    )
    checks = []
    for name in LOG_FIELDS:
        c = F.col(name)
        if name in TIME_FIELDS:
            bad = c.isNotNull() & parse_epoch_millis(c).isNull()
        elif name in INT_FIELDS:
            bad = c.isNotNull() & (coerce_int(c) == MISSING_INT) & ~equals_number(c, MISSING_INT)
        else:
            continue
        checks.append(F.when(bad, F.lit(name)))
    bad_fields = F.filter(F.array(*checks), lambda x: x.isNotNull())
    report = scanned.select(*KEY, "fields", bad_fields.alias("bad_fields"), "line")
    return report.filter((F.col("fields") != len(LOG_FIELDS)) | (F.size("bad_fields") > 0))

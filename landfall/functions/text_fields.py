"""Splitting tab-separated log lines and recognising missing tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.schemas import LOG_FIELDS, LOG_TEXT_SCHEMA, MISSING_TOKENS

# Tab-separated, double-quoted fields; a doubled quote inside a quoted field is
# a literal quote. Short rows are padded with nulls, extra fields are ignored.
_TSV_OPTIONS = {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A quoted field: starts at the line start or after a tab, ends before a tab or
# the line end; doubled quotes inside it are part of the field. Possessive, so that
# long fields need no stack.
_QUOTED_FIELD = r'(^|\t)"[^"]*+(?:""[^"]*+)*+"(?=\t|$)'


def split_log_line(line: Column) -> Column:
    """Struct of the 13 log fields as raw text (no missing-token handling)."""
    return F.from_csv(line, LOG_TEXT_SCHEMA.simpleString(), _TSV_OPTIONS)


def missing_to_null(field: Column) -> Column:
    """Null when the field is one of the missing tokens, else the field unchanged."""
    return F.when(~field.isin(MISSING_TOKENS), field)


def log_text_columns(line: Column) -> list[Column]:
    """The 13 fields of a log line as text columns, missing tokens turned into null."""
    parts = split_log_line(line)
    return [missing_to_null(parts.getField(name)).alias(name) for name in LOG_FIELDS]


def field_count(line: Column) -> Column:
    """Number of tab-separated fields of a line, a quoted field counting once."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "$1")
    return F.size(F.split(unquoted, "\t", -1))


def non_empty_line(line: Column) -> Column:
    """Predicate for lines that carry a row: not null and not the empty string."""
    return line.isNotNull() & (line != F.lit(""))

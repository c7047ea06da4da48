"""The log normaliser against a plain-Python version of the same rules."""

import csv
import datetime as dt
import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from landfall.operators import normalize
from landfall.schemas import INT_FIELDS, LOG_FIELDS, MISSING_TOKENS, TIME_FIELDS
from landfall.sources import tables

_TIME = re.compile(
    r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})(?:[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?"
)
_NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def py_time(text):
    m = _TIME.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, _, mo, d, h, mi, s, frac, off = m.groups()
    try:
        tz = dt.timezone.utc
        if off and off != "Z":
            sign = 1 if off[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        if int(s or 0) > 59:
            return None
        t = dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0), tzinfo=tz)
    except ValueError:
        return None
    ms = int((frac or "0")[:3].ljust(3, "0"))
    return int(t.timestamp()) * 1000 + ms


def py_int(text):
    if text is None:
        return -1
    t = text.strip()
    if not _NUM.fullmatch(t):
        return -1
    try:
        v = int(Decimal(t))
    except (InvalidOperation, OverflowError):
        return -1
    return v if -(2**31) <= v < 2**31 else -1


def py_normalize(line):
    fields = next(csv.reader([line], delimiter="\t", quotechar='"', doublequote=True, strict=False))
    fields = (fields + [None] * 13)[:13]
    out = {}
    for name, raw in zip(LOG_FIELDS, fields):
        v = None if raw is None or raw in MISSING_TOKENS else raw
        if name in TIME_FIELDS:
            out[name] = py_time(v)
        elif name in INT_FIELDS:
            out[name] = py_int(v)
        else:
            out[name] = v
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_normalize_matches_python(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    got = {
        (r["file_name"], r["line_no"]): r.asDict()
        for r in normalize.normalize_action_log(tables.read_log_lines(spark, folder)).collect()
    }
    rows = pq.read_table(tables.table_path(folder, "action_log_lines")).to_pylist()
    want = {}
    for r in rows:
        if r["line"]:
            want[(r["file_name"], r["line_no"])] = py_normalize(r["line"])
    assert set(got) == set(want)
    bad = [k for k in want if {n: got[k][n] for n in LOG_FIELDS} != want[k]]
    assert not bad, [(k, got[k], want[k]) for k in bad[:3]]


def test_head_actions_in_file_order(spark, sf001):
    lines = tables.read_log_lines(spark, sf001)
    head = normalize.head_actions(lines, 10).collect()
    keys = sorted(
        (r["file_name"], r["line_no"]) for r in lines.filter("line <> ''").select("file_name", "line_no").collect()
    )[:10]
    assert [(r.file_name, r.line_no) for r in head] == keys


def test_validate_log_flags_repaired_lines(spark):
    # Log lines made up for the test, two of them deliberately broken.
    lines = [
        ("f", 1, "2024-05-01\t1\ts\t2\t2024-05-01 00:00:00\tnull\t-1\t-1\tnull\tnull\tnull\tnull\t3"),
        ("f", 2, "2024-05-01\tabc\ts\t2\tnot-a-time\tnull\t-1.0\t-1\tnull\tnull\tnull\tnull\t3"),
        ("f", 3, "2024-05-01\t1\ts"),
        ("f", 4, ""),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    out = {r.line_no: r for r in normalize.validate_action_log(df).collect()}
    assert set(out) == {2, 3}
    assert out[2].bad_fields == ["user_id", "action_time"] and out[2].fields == 13
    assert out[3].fields == 3 and out[3].bad_fields == []

"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import datetime
import decimal

import duckdb
import pytest

from landfall import jobs
from landfall.reference_sql import QUERIES

TABLES = ["action_messages", "action_log_lines", "city_info", "product_info"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if hasattr(jobs, n)))
def test_job_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    res = duck.execute(QUERIES[name])
    assert df.columns == [d[0] for d in res.description]
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert got == want

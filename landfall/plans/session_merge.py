"""A stored session table, kept current by merging batches of landed rows.

Each merge reads its batch once, combines it with the table's latest version and
writes the next one. A version has two tables: ``visits``, one row per session,
user and page with counts that add up from batch to batch, and ``sessions``, the
summary that readers use. The distinct users and pages of a session are rows of
``visits``, so a session of any size is spread over many tasks.

A version's folder is named after the number of its batch and counts once its
``sessions`` are complete, so an interrupted merge is never seen. Older versions
stay for readers that still use them and can be deleted when those are done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.actions import kind_counts, valid_id
from landfall.sinks import filesystem as fsx

_KEYS = ["session_id", "user_id", "page_id"]
_SUMS = ["actions", "searches", "clicks", "orders", "pays"]


def _latest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number of the last batch merged and the folder of its version; -1 before the first."""
    whole = [
        f.name for f in fsx.list_dir(spark, root)
        if any(x.name == "_SUCCESS" for x in fsx.list_dir(spark, f"{root}/{f.name}/sessions"))
    ]
    last = max(whole, default=None)
    return (int(last.split("-")[0]), f"{root}/{last}") if last else (-1, None)


def _visits(rows: DataFrame) -> DataFrame:
    """Counts and times of a batch, per session, valid user and valid page."""
    ms = F.when(F.col("action_time_ms") >= 0, F.col("action_time_ms"))
    ids = [F.when(valid_id(F.col(c)), F.col(c)).alias(c) for c in ("user_id", "page_id")]
    return rows.filter(F.col("session_id").isNotNull()).groupBy("session_id", *ids).agg(
        F.count(F.lit(1)).alias("actions"), *kind_counts(), F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms")
    )


def _combined(visits: DataFrame, keys: list[str], *more) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in _SUMS]
    return visits.groupBy(*keys).agg(*sums, F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), *more)


def merge_batch(spark: SparkSession, rows: DataFrame, root: str, batch: int) -> bool:
    """Merge one batch of landed rows into the session table below ``root``.

    Batches come in rising numbers, as ``foreachBatch`` gives them. One that was
    merged before changes nothing and returns False.
    """
    last, version = _latest(spark, root)
    if batch <= last:
        return False
    visits = _visits(rows)
    if version:
        visits = _combined(spark.read.parquet(f"{version}/visits").unionByName(visits), _KEYS)
    new = f"{root}/{batch:012d}-{uuid.uuid4().hex[:12]}"
    visits.write.parquet(f"{new}/visits")
    users, pages = (F.count_distinct(c).alias(name) for c, name in (("user_id", "users"), ("page_id", "pages")))
    sessions = _combined(spark.read.parquet(f"{new}/visits"), ["session_id"], users, pages)
    sessions.select(
        "session_id", "actions", "users", "first_ms", "last_ms", (F.col("last_ms") - F.col("first_ms")).alias("duration_ms"),
        "pages", "searches", "clicks", "orders", "pays",
    ).write.parquet(f"{new}/sessions")
    return True


def read_session_table(spark: SparkSession, root: str) -> DataFrame:
    """The session table after the last batch."""
    version = _latest(spark, root)[1]
    if version is None:
        raise ValueError(f"no batch has been merged below {root}")
    return spark.read.parquet(f"{version}/sessions")


def merge_by_day(spark: SparkSession, landed: DataFrame, root: str, days_per_batch: int = 7) -> DataFrame:
    """Merge landed rows in batches of ``days_per_batch`` days (those without a day
    first) and return the session table. A second call with the same rows changes nothing."""
    days = [r["dt"] for r in landed.select("dt").distinct().orderBy("dt").collect()]
    for batch, i in enumerate(range(0, len(days), days_per_batch)):
        own = days[i : i + days_per_batch]
        wanted = F.col("dt").isin([d for d in own if d is not None])
        if None in own:
            wanted = F.coalesce(wanted, F.lit(True))
        merge_batch(spark, landed.filter(wanted), root, batch)
    return read_session_table(spark, root)

"""Neighbouring rows within sessions, without putting a whole session in one task.

A window partitioned by session would sort each session inside one task, so a
single hot session (a crawler can produce a large share of all rows) would
become one huge task. Instead the rows are sorted globally by
(session, time, page) with a range-partitioned sort, which splits a hot
session across tasks, and every row gets its dense position in that order.
Neighbours are then found by an equi-join on position + 1 (or + 2), which
spreads evenly because positions are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.settings import shared_dir

SEQ = "_seq"


def dense_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` with ``_seq``, the 0-based position of each row in the global ``order``.

    The sorted rows and their ids are checkpointed to the shared folder before
    positions are derived from them, so every reader sees the same positions even
    if a task is recomputed.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    # One row per sorted partition: its size and first id. Tiny by construction
    # (bounded by the number of shuffle partitions), so it is broadcast.
    parts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    start = F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    offsets = parts.select("_pid", "_first", start.alias("_start"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(SEQ, F.col("_start") + F.col("_mid") - F.col("_first"))
        .drop("_pid", "_mid", "_first", "_start")
    )


def session_steps(landed: DataFrame) -> DataFrame:
    """(session_id, _seq, page_id) of rows with a session and a time, in session order.

    Within a session rows are ordered by action_time_ms, then page_id.
    """
    rows = landed.filter(F.col("session_id").isNotNull() & F.col("action_time_ms").isNotNull()).select(
        "session_id", "action_time_ms", "page_id"
    )
    return dense_positions(rows, ["session_id", "action_time_ms", "page_id"]).select("session_id", SEQ, "page_id")


def _shifted(steps: DataFrame, by: int, page_name: str) -> DataFrame:
    return steps.select(
        F.col("session_id").alias(f"_s{by}"),
        (F.col(SEQ) - by).alias(SEQ),
        F.col("page_id").alias(page_name),
    )


def page_jumps(landed: DataFrame) -> DataFrame:
    """One row (session_id, from_page, to_page) per pair of neighbouring rows of a session."""
    steps = session_steps(landed)
    nxt = _shifted(steps, 1, "to_page")
    return (
        steps.join(nxt, SEQ)
        .filter(F.col("session_id") == F.col("_s1"))
        .select("session_id", F.col("page_id").alias("from_page"), "to_page")
    )


def page_triples(landed: DataFrame) -> DataFrame:
    """One row (page1, page2, page3) per three neighbouring rows of a session."""
    steps = session_steps(landed)
    return (
        steps.join(_shifted(steps, 1, "page2"), SEQ)
        .join(_shifted(steps, 2, "page3"), SEQ)
        .filter((F.col("session_id") == F.col("_s1")) & (F.col("session_id") == F.col("_s2")))
        .select(F.col("page_id").alias("page1"), "page2", "page3")
    )

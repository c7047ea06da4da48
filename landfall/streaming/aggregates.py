"""Streaming aggregates over the topic that never drop late rows.

Hourly counts, distinct-user sketches and users' runs of actions are kept as
per-micro-batch partial tables written by ``foreachBatch`` under
``batch_id=<n>/attempt=<id>``. Nothing is overwritten: a replayed batch writes
a new attempt, and readers keep one attempt per batch id, so no batch counts
twice; restarts resume from the query checkpoint.
Readers merge the partials: counts add up, HyperLogLog sketches union, and
runs join to sessions. Late rows simply add partials to an old hour:
no watermark, no lateness cut-off, no unbounded state store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landfall.operators.actions import kind_counts, valid_id
from landfall.operators.decode import landed_rows
from landfall.sinks import filesystem as fsx
from landfall.streaming.orders import order_events, unpaid_orders
from landfall.streaming.searches import search_events, unanswered_searches

# Runs are first built per (user, minute): a user busy enough to hold a large
# share of an hour is still split over many tasks, and the second pass sees at
# most one run per active minute of a user.
MINUTE_MS = 60_000
GAP_MS = 1_800_000  # inactivity that ends a user's session


def _run_partials(stream: DataFrame, root: str, per_batch, available_now: bool = True):
    """Run ``per_batch`` over each micro-batch, writing its result to the batch's own folder.

    With ``available_now`` the query processes what is available and stops;
    otherwise it keeps running and is returned.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # A letter first keeps the folder value a string when partitions are inferred.
        attempt = "a" + uuid.uuid4().hex
        per_batch(batch).write.parquet(f"{root}/partials/batch_id={batch_id}/attempt={attempt}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
        return None
    return writer.start()


def complete_attempts(spark: SparkSession, root: str) -> dict[int, str]:
    """One complete attempt's folder per batch id.

    An attempt that was stopped while writing has no ``_SUCCESS`` file and does not count.
    """
    complete: dict[int, str] = {}
    for marker in fsx.glob(spark, f"{root}/partials/*/*/_SUCCESS"):
        attempt = marker.path.rsplit("/", 1)[0]
        batch = int(attempt.rsplit("/", 2)[1].removeprefix("batch_id="))
        complete[batch] = min(attempt, complete.get(batch, attempt))
    return complete


def read_partials(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """The partial rows of every batch, from one complete attempt per batch."""
    folders = complete_attempts(spark, root).values()
    if schema and not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.option("basePath", f"{root}/partials").parquet(*folders).drop("batch_id", "attempt")


@dataclass(frozen=True)
class StreamReport:
    """A report over the topic that grows with each micro-batch.

    ``partial`` turns a batch of landed rows into the rows stored for it, and ``merged``
    turns the stored rows of all batches into the report.
    """

    partial: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame], DataFrame]

    def start(self, topic_stream: DataFrame, root: str) -> StreamingQuery:
        """Keep storing partial results below ``root`` until the query is stopped."""
        return _run_partials(landed_rows(topic_stream), root, self.partial, available_now=False)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """The report over all batches stored so far; also while the query runs."""
        return self.merged(read_partials(spark, root))

    def run(self, spark: SparkSession, topic_stream: DataFrame, root: str) -> DataFrame:
        """The report over everything that the topic holds now."""
        _run_partials(landed_rows(topic_stream), root, self.partial)
        return self.read(spark, root)


def _count_hours(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("dt").isNotNull()).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("actions"), *kind_counts())


def _add_hours(parts: DataFrame) -> DataFrame:
    return parts.groupBy("dt", "hr").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("actions", "searches", "clicks", "orders", "pays")]
    )


def _distinct_by_hour(column: str, known: Callable[[Column], Column], result: str, lg_k: int = 14) -> StreamReport:
    """Distinct values per event hour, from HyperLogLog sketches merged across micro-batches."""

    def partial(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("dt").isNotNull() & known(F.col(column))).groupBy("dt", "hr").agg(
            F.hll_sketch_agg(column, lg_k).alias("sketch")
        )

    def merged(parts: DataFrame) -> DataFrame:
        hours = parts.groupBy("dt", "hr").agg(F.hll_union_agg("sketch").alias("sketch"))
        return hours.select("dt", "hr", F.hll_sketch_estimate("sketch").alias(result))

    return StreamReport(partial, merged)


def merge_runs(runs: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Per-user sessions from runs (user_id, start_ms, end_ms, actions) of their actions.

    Runs that overlap or lie at most ``gap_ms`` apart belong to one session. All times
    inside a run are within the gap of one of its actions, so runs of different
    batches merge to the same sessions as the single actions would.
    """
    w = Window.partitionBy("user_id").orderBy("start_ms", "end_ms")
    prev_end = F.max("end_ms").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new = prev_end.isNull() | ((F.col("start_ms") - prev_end) > gap_ms)
    return runs.withColumn("session", F.sum(new.cast("int")).over(w)).groupBy("user_id", "session").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("actions").alias("actions")
    ).select("user_id", "start_ms", "end_ms", F.col("actions").cast("bigint").alias("actions"))


def sessionize(events: DataFrame, gap_ms: int = GAP_MS, bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Per-user sessions (user_id, start_ms, end_ms, actions) of (user_id, t) events.

    A session is a maximal run of a user's times, each at most ``gap_ms`` after
    the one before. Runs are first built within (user, time bucket), so a busy
    user's rows are split over many tasks; the runs of neighbouring buckets are
    then merged per user, on a table with one row per run.
    """
    bucketed = events.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_ms)))
    w = Window.partitionBy("user_id", "bucket").orderBy("t")
    starts = F.lag("t").over(w).isNull() | ((F.col("t") - F.lag("t").over(w)) > gap_ms)
    numbered = bucketed.withColumn("run", F.sum(starts.cast("int")).over(w))
    runs = numbered.groupBy("user_id", "bucket", "run").agg(
        F.min("t").alias("start_ms"), F.max("t").alias("end_ms"), F.count(F.lit(1)).alias("actions")
    )
    return merge_runs(runs, gap_ms)


def _batch_sessions(rows: DataFrame) -> DataFrame:
    timed = rows.filter((F.col("action_time_ms") >= 0) & valid_id(F.col("user_id")))
    return sessionize(timed.select("user_id", F.col("action_time_ms").alias("t")))


# The reports that can run beside the ingest, by name.
REPORTS = {
    "hourly_action_counts": StreamReport(_count_hours, _add_hours),
    "approx_active_users": _distinct_by_hour("user_id", valid_id, "approx_users"),
    "approx_active_sessions": _distinct_by_hour("session_id", F.isnotnull, "approx_sessions"),
    "abandoned_orders": StreamReport(order_events, unpaid_orders),
    "searches_without_click": StreamReport(search_events, unanswered_searches),
    "user_session_windows": StreamReport(_batch_sessions, merge_runs),
}


# --- reference SQL (DuckDB) ---------------------------------------------------------------

# Over a view ``landed`` of landed rows: counts per hour.
HOURLY_ACTION_COUNTS_SQL = """
SELECT dt, hr, count(*) AS actions,
       count(*) FILTER (WHERE search_keyword IS NOT NULL) AS searches,
       count(*) FILTER (WHERE click_category_id IS NOT NULL AND click_category_id <> -1) AS clicks,
       count(*) FILTER (WHERE order_category_ids IS NOT NULL) AS orders,
       count(*) FILTER (WHERE pay_category_ids IS NOT NULL) AS pays
FROM landed WHERE dt IS NOT NULL GROUP BY dt, hr
"""

# Over a view ``landed``: gaps-and-islands sessions per user.
USER_SESSION_WINDOWS_SQL = """
WITH e AS (SELECT user_id, action_time_ms AS t FROM landed
           WHERE action_time_ms IS NOT NULL AND action_time_ms >= 0 AND user_id <> -1),
f AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS s FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(t) AS start_ms, max(t) AS end_ms, count(*) AS actions FROM g GROUP BY user_id, sid
"""

"""Continuous ingest: topic stream → landed Parquet partitioned by dt / hr.

Exactly-once comes from Spark's file sink: each micro-batch's files are listed
in the sink's ``_spark_metadata`` log only after the batch commits, the source
offsets are checkpointed, and a restarted query replays an uncommitted batch.
Readers that go through the log never see files of an uncommitted batch.

Success markers are written by a second stream over the landed table: it only
sees committed files, and for each batch it marks the partitions those files
belong to, so late data refreshes the marker of an old partition too.
"""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from landfall.operators.decode import landed_rows, malformed, well_formed
from landfall.schemas import LANDED_COLUMNS, LANDED_SCHEMA
from landfall.sources.topic import read_kafka_stream
from landfall.sinks.landing import (
    BYTES_PER_ROW,
    TARGET_FILE_BYTES,
    mark_partition_values,
    rows_per_file,
)


@dataclass
class IngestSettings:
    """Settings of one ingest job.

    ``output`` and ``checkpoint`` must be durable, shared folders (or object
    store paths). ``trigger_seconds`` is the commit interval; every trigger
    closes its files, so no file holds rows of triggers further apart.
    ``max_rows_per_trigger`` bounds a trigger of the Kafka source. Most of its rows
    belong to the last hour, which gets a writer task per ``target_file_bytes`` of them.
    Messages that do not decode stop the job, unless ``quarantine`` names a folder for them.
    """

    output: str
    checkpoint: str
    tz: str = "UTC"
    trigger_seconds: int = 60
    target_file_bytes: int = TARGET_FILE_BYTES
    bytes_per_row: int = BYTES_PER_ROW
    max_rows_per_trigger: int | None = None
    query_name: str | None = None
    quarantine: str | None = None

    @property
    def last_hour_writers(self) -> int:
        return max(1, math.ceil((self.max_rows_per_trigger or 0) * self.bytes_per_row / self.target_file_bytes))


def _trigger(writer, settings: IngestSettings, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")


def start_ingest(topic_stream: DataFrame, settings: IngestSettings, available_now: bool = False) -> StreamingQuery:
    """Start the append-only ingest of a topic stream into the landed table.

    No watermark: late and out-of-order messages land in the partition of their
    own event time, adding files to old partitions.
    """
    messages = well_formed(topic_stream) if settings.quarantine else topic_stream
    landed = landed_rows(messages, settings.tz).select(*LANDED_COLUMNS)
    # One writer task, and so one file, per hour that a trigger touches; only the hour
    # just past is spread over several.
    fresh = F.unix_millis(F.current_timestamp()) - F.col("action_time_ms") < 3_600_000
    part = F.when(fresh, F.pmod(F.xxhash64(*LANDED_COLUMNS), F.lit(settings.last_hour_writers))).otherwise(0)
    landed = landed.repartition("dt", "hr", part)
    writer = (
        landed.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("dt", "hr")
        .option("path", settings.output)
        .option("checkpointLocation", f"{settings.checkpoint.rstrip('/')}/ingest")
        .option("maxRecordsPerFile", rows_per_file(settings.target_file_bytes, settings.bytes_per_row))
    )
    if settings.query_name:
        writer = writer.queryName(settings.query_name)
    return _trigger(writer, settings, available_now).start()


def start_markers(spark: SparkSession, settings: IngestSettings, available_now: bool = False) -> StreamingQuery:
    """Start the stream that writes ``_SUCCESS`` into partitions with newly committed files."""
    committed = spark.readStream.schema(LANDED_SCHEMA).parquet(settings.output).select("dt", "hr")
    output = settings.output

    def mark(batch: DataFrame, batch_id: int) -> None:
        # Only the partition columns are selected, so no data column is read;
        # one row per touched partition comes back (bounded by the hours a
        # batch covers).
        parts = [(r["dt"], r["hr"]) for r in batch.distinct().collect()]
        mark_partition_values(batch.sparkSession, output, parts)

    writer = committed.writeStream.foreachBatch(mark).option(
        "checkpointLocation", f"{settings.checkpoint.rstrip('/')}/markers"
    )
    return _trigger(writer, settings, available_now).start()


def start_quarantine(topic_stream: DataFrame, settings: IngestSettings, available_now: bool = False) -> StreamingQuery:
    """Start the stream that writes malformed messages, as they are, to ``settings.quarantine``.

    It reads the topic on its own and keeps its own progress, so each table gets its
    messages exactly once, whichever of the two streams stops.
    """
    writer = (
        malformed(topic_stream)
        .writeStream.format("parquet")
        .option("path", settings.quarantine)
        .option("checkpointLocation", f"{settings.checkpoint.rstrip('/')}/quarantine")
    )
    return _trigger(writer, settings, available_now).start()


def ingest_available(spark: SparkSession, topic_stream: DataFrame, settings: IngestSettings) -> None:
    """Land everything the topic holds now, then mark the partitions, and stop."""
    q = start_ingest(topic_stream, settings, available_now=True)
    q.awaitTermination()
    if settings.quarantine:
        start_quarantine(topic_stream, settings, available_now=True).awaitTermination()
    m = start_markers(spark, settings, available_now=True)
    m.awaitTermination()


def start_kafka_ingest(
    spark: SparkSession, bootstrap_servers: str, topic: str, settings: IngestSettings, **source_args: str
) -> tuple[StreamingQuery, ...]:
    """The ingest job: subscribe to ``topic`` and land it as ``settings`` say.

    Starts the exactly-once landing stream, the marker stream and, if set, the quarantine
    stream; all keep their progress under the checkpoint folder. ``source_args`` are those of
    :func:`~landfall.sources.topic.kafka_source_options`, such as
    ``starting_offsets`` and ``group_id_prefix``. Requires the Kafka connector.
    """
    stream = read_kafka_stream(
        spark, bootstrap_servers, topic, max_offsets_per_trigger=settings.max_rows_per_trigger, **source_args
    )
    quarantine = (start_quarantine(stream, settings),) if settings.quarantine else ()
    return start_ingest(stream, settings), start_markers(spark, settings), *quarantine


def run_until_one_stops(spark: SparkSession, queries: tuple[StreamingQuery, ...]) -> None:
    """Wait for the first query to end, then stop the others; raises its error, if it failed."""
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()


class BatchTimes(StreamingQueryListener):
    """Collects a row per micro-batch of the session's streams, however many there are.

    (A query's own ``recentProgress`` forgets all but the latest.)
    """

    def __init__(self) -> None:
        self.rows: dict[str, dict[int, tuple]] = defaultdict(dict)
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        trigger_ms = int(p.durationMs.get("triggerExecution", 0))
        rate = p.numInputRows * 1000.0 / trigger_ms if trigger_ms else None
        write_ms = int(p.durationMs.get("addBatch", 0))
        if write_ms or p.numInputRows:  # else the stream was idle
            self.rows[str(p.runId)][p.batchId] = (p.batchId, p.numInputRows, trigger_ms, write_ms, rate)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def ingest_with_progress(spark: SparkSession, topic_stream: DataFrame, settings: IngestSettings) -> DataFrame:
    """Land what the topic holds now and report each micro-batch of the ingest.

    One row per batch: input rows, time of the whole trigger and of the write
    (``addBatch``), and rows per second. The trigger time is how long the batch's
    rows took to become visible once the trigger started.
    """
    times = BatchTimes()
    spark.streams.addListener(times)
    try:
        q = start_ingest(topic_stream, settings, available_now=True)
        q.awaitTermination()
        run = str(q.runId)
        if not times.ended[run].wait(60):  # events arrive a little after the query's end
            raise RuntimeError("the end of the ingest was not reported")
    finally:
        spark.streams.removeListener(times)
    start_markers(spark, settings, available_now=True).awaitTermination()
    schema = "batch_id bigint, input_rows bigint, trigger_ms bigint, write_ms bigint, rows_per_second double"
    return spark.createDataFrame(sorted(times.rows[run].values()), schema)

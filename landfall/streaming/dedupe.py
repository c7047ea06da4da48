"""Landing a topic stream without the copies that producers send again.

A message is a copy when an equal value was sent at most ``window_ms`` before it.
Send time is cut into buckets of that width. All messages of a value within one
bucket are copies of the first one, so a batch is first aggregated to one row per
value and bucket (partly before the shuffle, so a value sent very often is no hot
key), and only the first message of a bucket is compared with the buckets around it.

What was seen is a small table of value hashes and send times, written anew by every
micro-batch. A message that arrives late finds no entry there and lands: forgetting
can let a copy through, but never loses a message.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.operators.decode import landed_rows, without_tombstones
from landfall.schemas import LANDED_COLUMNS, LANDED_SCHEMA
from landfall.sinks import filesystem as fsx
from landfall.streaming.aggregates import complete_attempts, read_partials

WINDOW_MS = 600_000


def first_sent(messages: DataFrame, seen: DataFrame | None, window_ms: int = WINDOW_MS) -> DataFrame:
    """One row per value and time bucket: value_id, bucket, first_ms, last_ms, message, keep.

    ``message`` is the bucket's first new message (null if it has none) and ``keep``
    tells whether that one is no copy. ``seen`` holds rows of earlier batches.
    """
    ms = F.unix_millis("msg_ts")
    new = (
        without_tombstones(messages)
        .groupBy(F.unhex(F.sha2("msg_value", 256)).alias("value_id"), F.floor(ms / window_ms).alias("bucket"))
        .agg(
            F.min(ms).alias("first_ms"),
            F.max(ms).alias("last_ms"),
            F.min(F.struct("msg_ts", "msg_partition", "msg_offset", "msg_value")).alias("message"),
        )
        .withColumn("seen_ms", F.lit(None).cast("bigint"))
    )
    rows = new
    if seen is not None:
        old = seen.select("value_id", "bucket", "first_ms", "last_ms", F.col("first_ms").alias("seen_ms"))
        rows = new.unionByName(old, allowMissingColumns=True)
    buckets = rows.groupBy("value_id", "bucket").agg(
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.min("seen_ms").alias("seen_ms"),
        F.min("message").alias("message"),
    )
    by_time = Window.partitionBy("value_id").orderBy("bucket")
    sent = F.unix_millis("message.msg_ts")
    before, after = F.lag("last_ms").over(by_time), F.lead("seen_ms").over(by_time)
    copy = F.coalesce(sent - before <= window_ms, F.lit(False)) | F.coalesce(after - sent <= window_ms, F.lit(False))
    keep = F.col("message").isNotNull() & F.col("seen_ms").isNull() & ~copy
    return buckets.select("value_id", "bucket", "first_ms", "last_ms", "message", keep.alias("keep"))


def dedupe_and_land(
    spark: SparkSession,
    topic_stream: DataFrame,
    root: str,
    window_ms: int = WINDOW_MS,
    remember_ms: int | None = None,
) -> DataFrame:
    """Land what the topic holds now without re-sent copies; returns the landed table.

    Entries are remembered for ``remember_ms`` of send time before the newest message
    (the window, if not given). Set it higher where topic partitions lag behind each
    other, so that copies which arrive late are recognised too. A restarted stream goes
    on after its last complete batch.
    """
    remember = remember_ms or window_ms
    own: list[str] = []  # tables of seen values that this run wrote

    def land(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = {n: path for n, path in complete_attempts(session, f"{root}/seen").items() if n < batch_id}
        seen = None
        if earlier:
            seen = session.read.parquet(earlier[max(earlier)])
            newest = seen.agg(F.max("last_ms")).first()[0]
            seen = seen.filter(F.col("last_ms") >= (newest or 0) - remember)
        attempt = f"partials/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
        path = f"{root}/seen/{attempt}"
        first_sent(batch, seen, window_ms).write.parquet(path)
        kept = session.read.parquet(path).filter("keep").select("message.*")
        rows = landed_rows(kept).select(*LANDED_COLUMNS).repartition("dt", "hr")
        rows.write.partitionBy("dt", "hr").parquet(f"{root}/landed/{attempt}")
        own.append(path)
        while len(own) > 2:  # a batch that is tried again needs the table before it
            fsx.delete(session, own.pop(0))

    writer = topic_stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_partials(spark, f"{root}/landed", LANDED_SCHEMA)


# Reference SQL (DuckDB) over a view ``action_messages``: messages kept when no identical
# value was sent at most ten minutes before (ties by partition and offset).
DEDUPED_MESSAGES_SQL = """
SELECT * EXCLUDE (prev_ms) FROM (
  SELECT *, lag(epoch_ms(msg_ts)) OVER (PARTITION BY msg_value ORDER BY msg_ts, msg_partition, msg_offset) AS prev_ms
  FROM action_messages WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0
) WHERE prev_ms IS NULL OR epoch_ms(msg_ts) - prev_ms > 600000
"""

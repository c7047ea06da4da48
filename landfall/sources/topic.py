"""The action topic as a stream: Kafka, or a folder of topic files offline.

Both yield the columns of the topic table (msg_partition, msg_offset, msg_ts,
topic, msg_key, msg_value), so every later step is shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.schemas import TOPIC_SCHEMA


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    group_id_prefix: str = "landfall-ingest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options of the Kafka source: subscribe by name, one consumer group per job,
    latest offsets on a first start (later starts resume from the checkpoint)."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "groupIdPrefix": group_id_prefix,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **kw) -> DataFrame:
    """Subscribe to ``topic`` (requires the spark-sql-kafka connector on the classpath)."""
    raw = spark.readStream.format("kafka").options(**kafka_source_options(bootstrap_servers, topic, **kw)).load()
    return raw.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_topic_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a topic folder as they arrive (offline transport).

    The file source records processed files in the query checkpoint, so a
    restart resumes after the last committed batch.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def with_offsets_from(topic: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Messages at or after a start offset per partition (``msg_partition``, ``start_offset``).

    The start table has one row per topic partition, so it is broadcast.
    """
    starts = F.broadcast(start_offsets.select("msg_partition", "start_offset"))
    return topic.join(starts, "msg_partition").filter(F.col("msg_offset") >= F.col("start_offset")).drop(
        "start_offset"
    )


def middle_offsets(topic: DataFrame) -> DataFrame:
    """Per partition: min_offset + (max_offset - min_offset) div 2, as ``start_offset``."""
    agg = topic.groupBy("msg_partition").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
    return agg.select(
        "msg_partition",
        (F.col("lo") + F.call_function("div", F.col("hi") - F.col("lo"), F.lit(2))).alias("start_offset"),
    )


def read_text_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream an offline topic folder of text files (one JSON message per line)."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"),
    )

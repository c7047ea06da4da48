"""Publishing encoded action rows to the topic.

Kafka is the real transport (unkeyed messages, at-least-once delivery: a
failed write fails the job, and a retried task may add a copy but never loses
one). Offline, a folder of text files with one JSON message per line stands in
for the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(bootstrap_servers: str, topic: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    opts.update(extra or {})
    return opts


def publish_to_kafka(encoded: DataFrame, bootstrap_servers: str, topic: str, extra: dict[str, str] | None = None) -> None:
    """Send every row's ``value`` as one unkeyed message (requires the Kafka connector)."""
    (
        encoded.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .options(**kafka_options(bootstrap_servers, topic, extra))
        .save()
    )


def publish_to_folder(encoded: DataFrame, folder: str, mode: str = "append") -> None:
    """Write every row's ``value`` as one line of text under ``folder`` (the offline topic)."""
    encoded.select(F.col("value").cast("string").alias("value")).write.mode(mode).text(folder)


def read_folder_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of an offline topic folder, shaped like the topic table (msg_key null)."""
    return spark.read.text(folder).select(
        F.lit(None).cast("int").alias("msg_partition"),
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("timestamp").alias("msg_ts"),
        F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"),
    )

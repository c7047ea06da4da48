"""Batch jobs over the topic and the log: backfill, direct landing, publishing, audits.

Each job is a single lazy plan over the input tables plus a write; jobs return
the written table read back so callers can check what landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.messages import encode_action
from landfall.operators.decode import landed_rows, with_partitions
from landfall.operators.normalize import normalize_action_log
from landfall.schemas import LANDED_COLUMNS
from landfall.sinks import landing
from landfall.sinks.topic import publish_to_folder, publish_to_kafka, read_folder_topic
from landfall.sources.log_files import read_log_files


def backfill_landed_actions(topic: DataFrame, root: str, tz: str = "UTC", **write_args) -> DataFrame:
    """Land a whole topic table in one batch under ``root`` and return the table read back."""
    landing.write_landed(landed_rows(topic, tz), root, **write_args)
    return landing.read_landed(topic.sparkSession, root)


def log_landed_rows(lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Landed rows of the raw log, without a topic in between."""
    norm = normalize_action_log(lines)
    projected = norm.select(
        *[F.col("action_time").alias("action_time_ms") if c == "action_time_ms" else F.col(c) for c in LANDED_COLUMNS[:-2]]
    )
    return with_partitions(projected, tz)


def land_action_log(lines: DataFrame, root: str, tz: str = "UTC", **write_args) -> DataFrame:
    """Normalise the raw log, land it under ``root`` and return the table read back."""
    landing.write_landed(log_landed_rows(lines, tz), root, **write_args)
    return landing.read_landed(lines.sparkSession, root)


def encode_action_log(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, value): each normalised log row as one JSON message."""
    return normalize_action_log(lines).select("file_name", "line_no", encode_action().alias("value"))


def publish_action_log(
    lines: DataFrame,
    folder: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = "user_actions",
) -> None:
    """Normalise and publish the log: to Kafka when brokers are given, else to a topic folder."""
    encoded = encode_action_log(lines)
    if bootstrap_servers:
        publish_to_kafka(encoded, bootstrap_servers, topic)
    elif folder:
        publish_to_folder(encoded, folder)
    else:
        raise ValueError("give bootstrap_servers or folder")


def published_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of an offline topic folder as topic rows."""
    return read_folder_topic(spark, folder)


def publish_log_files(
    spark: SparkSession,
    log_path: str,
    bootstrap_servers: str | None = None,
    topic: str = "user_actions",
    folder: str | None = None,
) -> int:
    """The publish job: read the raw log files under ``log_path``, normalise every
    row and publish it as one unkeyed JSON message; returns the rows published.

    A failed send fails the write (Spark retries the task, so delivery is at
    least once); the error names the topic and the log path.
    """
    lines = read_log_files(spark, log_path)
    try:
        publish_action_log(lines, folder=folder, bootstrap_servers=bootstrap_servers, topic=topic)
    except Exception as err:
        raise RuntimeError(f"publishing {log_path} to topic {topic!r} failed: {err}") from err
    return normalize_action_log(lines).count()

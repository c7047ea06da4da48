"""Watching the log folder: publish the rows of each newly arrived log file.

The file source keeps the list of processed files in the query checkpoint, so
each file is published once, also across restarts; a copy of a file under a
new name is a new file. Offline, the topic is a folder written by the text
file sink, whose commit log makes every file's messages appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landfall.functions.messages import encode_action
from landfall.functions.text_fields import log_text_columns, non_empty_line
from landfall.operators.normalize import normalize_fields
from landfall.sources.log_files import stream_log_files


def start_log_publisher(
    spark: SparkSession,
    log_folder: str,
    topic_folder: str | None,
    checkpoint: str,
    glob: str = "*",
    max_files_per_trigger: int = 8,
    available_now: bool = False,
    trigger_seconds: int = 60,
    kafka: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start publishing the normalised rows of new log files as JSON messages.

    They go to the topic that the ``kafka`` options name (at least once; requires the
    connector), or else to ``topic_folder``.
    """
    lines = stream_log_files(spark, log_folder, glob=glob, max_files=max_files_per_trigger)
    scanned = lines.filter(non_empty_line(F.col("line"))).select(*log_text_columns(F.col("line")))
    encoded = normalize_fields(scanned, keep=[]).select(encode_action().alias("value"))
    writer = encoded.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.format("kafka").options(**kafka) if kafka else writer.format("text").option("path", topic_folder)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()

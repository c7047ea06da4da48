"""Audits of the topic itself: partitions and offsets, re-sent copies, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.messages import decoded_columns, is_tombstone
from landfall.functions.times import partition_dt, partition_hr
from landfall.operators.decode import DECODED_MESSAGES_SQL, LANDED_ROWS_SQL, decode_actions, without_tombstones


def topic_partition_offsets(topic: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, missing offsets, time range, tombstones."""
    agg = topic.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("msg_ts").alias("first_ts"),
        F.max("msg_ts").alias("last_ts"),
        F.count_if(is_tombstone(F.col("msg_value"))).alias("tombstones"),
    )
    return agg.select(
        "msg_partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_ts",
        "last_ts",
        "tombstones",
    )


def duplicate_message_report(topic: DataFrame) -> DataFrame:
    """Groups of identical non-empty message values sent more than once.

    Grouped on the raw bytes; only the groups with copies are decoded, after
    the aggregation, so the JSON parse runs once per group, not per message.
    """
    first = F.min(F.struct("msg_ts", "msg_partition", "msg_offset"))
    groups = (
        without_tombstones(topic)
        .groupBy("msg_value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("first"), F.max("msg_ts").alias("last_ts"))
        .filter(F.col("copies") >= 2)
    )
    decoded = groups.select("*", *decoded_columns(F.col("msg_value")))
    return decoded.select(
        F.col("first.msg_partition").alias("first_partition"),
        F.col("first.msg_offset").alias("first_offset"),
        F.col("first.msg_ts").alias("first_ts"),
        "last_ts",
        "copies",
        "session_id",
        "action_time",
    )


def event_lateness_by_hour(topic: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Per landed hour: messages, late messages (over ``late_ms``), max lateness, last arrival."""
    rows = decode_actions(topic, keep=["msg_ts"])
    timed = rows.filter(F.col("action_time").isNotNull()).select(
        partition_dt(F.col("action_time")).alias("dt"),
        partition_hr(F.col("action_time")).alias("hr"),
        "msg_ts",
        (F.unix_millis("msg_ts") - F.col("action_time")).alias("lateness_ms"),
    )
    return timed.groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lateness_ms") > late_ms).alias("late_rows"),
        F.max("lateness_ms").alias("max_lateness_ms"),
        F.max("msg_ts").alias("last_arrival"),
    )


def expected_rows_per_hour(topic: DataFrame) -> DataFrame:
    """Rows the ingest should land per (dt, hr), the null partition included."""
    rows = decode_actions(topic, keep=[])
    return rows.groupBy(
        partition_dt(F.col("action_time")).alias("dt"), partition_hr(F.col("action_time")).alias("hr")
    ).agg(F.count(F.lit(1)).alias("expected"))


def reconcile_topic_and_landed(topic: DataFrame, landed_table: DataFrame) -> DataFrame:
    """Per (dt, hr): messages expected from the topic vs rows found in the landed table."""
    expected = expected_rows_per_hour(topic)
    landed = landed_table.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("landed"))
    cond = expected["dt"].eqNullSafe(landed["dt"]) & expected["hr"].eqNullSafe(landed["hr"])
    both = expected.join(landed, cond, "full_outer")
    exp = F.coalesce(expected["expected"], F.lit(0))
    got = F.coalesce(landed["landed"], F.lit(0))
    return both.select(
        F.coalesce(expected["dt"], landed["dt"]).alias("dt"),
        F.coalesce(expected["hr"], landed["hr"]).alias("hr"),
        exp.alias("expected"),
        got.alias("landed"),
        (got - exp).alias("difference"),
    )


# --- reference SQL (DuckDB) over a view ``action_messages`` of the topic ------------------

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts,
       count(*) FILTER (WHERE msg_value IS NULL OR octet_length(msg_value) = 0) AS tombstones
FROM action_messages GROUP BY msg_partition
"""

DUPLICATE_MESSAGE_REPORT_SQL = f"""
WITH g AS (
  SELECT msg_value, count(*) AS copies, arg_min(msg_partition, (msg_ts, msg_partition, msg_offset)) AS first_partition,
         arg_min(msg_offset, (msg_ts, msg_partition, msg_offset)) AS first_offset, min(msg_ts) AS first_ts,
         max(msg_ts) AS last_ts
  FROM action_messages WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0
  GROUP BY msg_value HAVING count(*) >= 2)
SELECT g.first_partition, g.first_offset, g.first_ts, g.last_ts, g.copies, d.session_id, d.action_time
FROM g JOIN ({DECODED_MESSAGES_SQL}) d ON d.msg_partition = g.first_partition AND d.msg_offset = g.first_offset
"""

EVENT_LATENESS_BY_HOUR_SQL = f"""
WITH d AS (SELECT *, epoch_ms(msg_ts) - action_time AS lateness_ms,
                  make_timestamp(CAST(trunc(action_time / 1000.0) AS BIGINT) * 1000000) AS t
           FROM ({DECODED_MESSAGES_SQL}) WHERE action_time IS NOT NULL)
SELECT strftime(t, '%Y-%m-%d') AS dt, strftime(t, '%H') AS hr, count(*) AS rows,
       count(*) FILTER (WHERE lateness_ms > 3600000) AS late_rows, max(lateness_ms) AS max_lateness_ms,
       max(msg_ts) AS last_arrival
FROM d GROUP BY 1, 2
"""

EXPECTED_ROWS_PER_HOUR_SQL = f"SELECT dt, hr, count(*) AS expected FROM ({LANDED_ROWS_SQL}) GROUP BY dt, hr"

"""Readers for the stored tables: topic messages, raw log lines and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.schemas import CITY_SCHEMA, LOG_LINES_SCHEMA, PRODUCT_SCHEMA, TOPIC_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Fan a scan out over all cores when it yields fewer splits than there are cores.

    A table stored as one large row group scans in one task, which would make
    the row-wise parsing that follows single-threaded. Such scans get one
    round-robin shuffle; scans that already have enough splits (any large,
    well-laid-out table) are left as they are, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_topic_table(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a batch table: one row per message (msg_partition, msg_offset, ...)."""
    return spread(spark.read.schema(TOPIC_SCHEMA).parquet(table_path(folder, "action_messages")))


def read_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw action log lines (file_name, line_no, line)."""
    return spread(spark.read.schema(LOG_LINES_SCHEMA).parquet(table_path(folder, "action_log_lines")))


def read_cities(spark: SparkSession, folder: str) -> DataFrame:
    """City lookup (city_id, city_name, area)."""
    return spark.read.schema(CITY_SCHEMA).parquet(table_path(folder, "city_info"))


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product lookup (product_id, product_name, seller_type)."""
    return spark.read.schema(PRODUCT_SCHEMA).parquet(table_path(folder, "product_info"))

"""Reading raw tab-separated action log files as (file_name, line_no, line) rows.

Line numbers are exact and do not depend on how files are split: every split
is numbered locally, and the line counts of the earlier splits of the same
file (a small table with one row per split) give its offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.text_fields import missing_to_null
from landfall.schemas import LOG_FIELDS, LOG_TEXT_SCHEMA
from landfall.settings import maybe_broadcast


def _relative(path_col, root: str):
    # File paths come back as URIs, with special characters percent-encoded;
    # keep the decoded part below ``root``.
    return F.substring_index(F.url_decode(path_col), root.rstrip("/") + "/", -1)


def read_log_files(
    spark: SparkSession, path: str, glob: str = "*.tsv", name_root: str | None = None
) -> DataFrame:
    """All lines of the log files under ``path`` (recursively), blank lines included.

    ``file_name`` is the file path below ``name_root`` (default: the parent of
    ``path``), e.g. ``action_log/2024-05-01/actions-h0001.tsv``.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(path)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = F.sum("_n").over(
        Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select("_path", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    root = name_root or path.rstrip("/").rsplit("/", 1)[0]
    return raw.join(maybe_broadcast(offsets), ["_path", "_block"]).select(
        _relative(F.col("_path"), root).alias("file_name"),
        (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def stream_log_files(spark: SparkSession, path: str, glob: str = "*.tsv", max_files: int = 1) -> DataFrame:
    """Newly arriving log files under ``path`` as a stream of raw text lines.

    Each line carries its file's path; the file source records the files it has
    processed in the query checkpoint, so a restart neither repeats nor skips a
    file.
    """
    return (
        spark.readStream.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .text(path)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))
    )


def read_action_tsv(spark: SparkSession, path: str, glob: str = "*.tsv", name_root: str | None = None) -> DataFrame:
    """The log files under ``path`` parsed straight by the CSV reader: one row per
    non-blank line with file_name and the 13 fields as text, missing tokens as null.

    Headerless, explicit all-text schema, tab separator, double-quoted fields
    (a doubled quote is a literal quote); short rows are padded with nulls and
    fields past the 13th are ignored. Use :func:`read_log_files` when exact
    line numbers are needed.
    """
    rows = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .csv(path, schema=LOG_TEXT_SCHEMA, sep="\t", header=False, quote='"', escape='"', mode="PERMISSIVE")
    )
    root = name_root or path.rstrip("/").rsplit("/", 1)[0]
    return rows.select(
        _relative(F.col("_metadata.file_path"), root).alias("file_name"),
        *[missing_to_null(F.col(c)).alias(c) for c in LOG_FIELDS],
    )

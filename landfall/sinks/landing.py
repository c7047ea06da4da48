"""The landed table: Parquet under ``dt=<yyyy-MM-dd>/hr=<HH>`` folders.

Writes bound every file by an estimated size, mark every partition that
received committed data with an empty ``_SUCCESS`` file, and read the table
back with ``dt`` and ``hr`` kept as strings.

Compaction and day replacement leave the written files alone, since a stream may
own them. They add a version: new files, a list of the files that these replace, and
a marker that makes both count at once. :func:`read_landed` follows the versions.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.schemas import LANDED_COLUMNS, LANDED_SCHEMA
from landfall.sinks import filesystem as fsx

TARGET_FILE_BYTES = 100 * 1024 * 1024
# Parquet bytes per landed row, used to turn a byte target into a row cap.
# Large files of this data model measure 20-23 bytes per row (session ids and
# sparse text compress well); 24 keeps files just under the target.
BYTES_PER_ROW = 24
# The texts of a row that has more than this count in full, as if they did not compress.
USUAL_TEXT_BYTES = 200
# Rows are dealt to the writers of an hour by hash, so one may get a little more than its share.
FILE_SLACK = 1.05
MARKER = "_SUCCESS"
# Rewritten partitions lie in this folder of the table; other readers of the table skip it.
VERSIONS = "_versions"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's own job marker at the table root is turned off: only partitions with
# data carry a marker.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def rows_per_file(target_bytes: int = TARGET_FILE_BYTES, bytes_per_row: int = BYTES_PER_ROW) -> int:
    return max(1, int(target_bytes // max(1, bytes_per_row)))


def object_store_options(endpoint: str, path_style: bool = True, access_key: str | None = None, secret_key: str | None = None) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store with a custom endpoint.

    Apply them with :func:`use_object_store`; credentials are best left to the
    environment's provider chain.
    """
    opts = {
        "fs.s3a.endpoint": endpoint,
        "fs.s3a.path.style.access": "true" if path_style else "false",
    }
    if access_key and secret_key:
        opts["fs.s3a.access.key"] = access_key
        opts["fs.s3a.secret.key"] = secret_key
    return opts


def use_object_store(spark: SparkSession, options: dict[str, str]) -> None:
    """Make every later read, write and marker of the session use these store settings."""
    for key, value in options.items():
        spark._jsc.hadoopConfiguration().set(key, value)


def _with_writer(rows: DataFrame, sizes: list[tuple], target_bytes: int, spread: Column) -> tuple[DataFrame, int]:
    """``rows`` with the number of the task that writes each, and how many tasks there are.

    ``sizes`` has (dt, hr, bytes) of every partition. A partition gets a task, and so a
    file, per ``target_bytes``, among which ``spread`` deals its rows; small ones share.
    """
    spark = rows.sparkSession
    share = min(target_bytes, sum(size for *_, size in sizes) / spark.sparkContext.defaultParallelism)
    writers, task, held = [], 0, 0
    for dt, hr, size in sizes:
        files = max(1, math.ceil(size / target_bytes))
        if held and held + size > share:
            task, held = task + 1, 0
        writers.append((dt, hr, task, files))
        task, held = (task + files, 0) if files > 1 else (task, held + size)
    of = spark.createDataFrame(writers, "dt_of string, hr_of string, first_writer int, files int")
    same = F.col("dt").eqNullSafe(F.col("dt_of")) & F.col("hr").eqNullSafe(F.col("hr_of"))
    # one row per hour of the table, so small enough for every task
    numbered = rows.join(F.broadcast(of), same).withColumn("writer", F.col("first_writer") + F.pmod(spread, "files").cast("int"))
    return numbered, task + 1


def _write_partitions(rows: DataFrame, sizes: list[tuple], root: str, mode: str, target_bytes: int, spread: Column, **options) -> None:
    """Write ``rows`` with the files that ``sizes`` ask for, then mark the partitions."""
    numbered, tasks = _with_writer(rows, sizes, target_bytes, spread)
    writer = numbered.repartitionById(tasks, "writer").select(*LANDED_COLUMNS).write.mode(mode)
    writer.options(**_WRITE_OPTIONS, **options).partitionBy("dt", "hr").parquet(root)
    mark_partition_values(rows.sparkSession, root, [(dt, hr) for dt, hr, _ in sizes])


def write_landed(
    landed: DataFrame,
    root: str,
    mode: str = "append",
    target_file_bytes: int = TARGET_FILE_BYTES,
    bytes_per_row: int = BYTES_PER_ROW,
) -> None:
    """Write landed rows under ``root/dt=/hr=`` and mark the partitions written.

    The rows of each hour are counted first, and the bytes of unusually long texts with
    them: an hour gets a writer task per ``target_file_bytes``, so a busy hour is spread
    and its files are still few.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in LANDED_SCHEMA if f.dataType == T.StringType()]
    text = reduce(Column.__add__, texts)
    long_text = F.when(text > USUAL_TEXT_BYTES, text).otherwise(0)
    counts = landed.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("rows"), F.sum(long_text).alias("long"))
    sizes = [(r["dt"], r["hr"], r["rows"] * bytes_per_row + r["long"]) for r in counts.orderBy("dt", "hr").collect()]
    cap = math.ceil(rows_per_file(target_file_bytes, bytes_per_row) * FILE_SLACK)
    _write_partitions(landed, sizes, root, mode, target_file_bytes, F.xxhash64(*LANDED_COLUMNS), maxRecordsPerFile=cap)


def live_versions(spark: SparkSession, root: str) -> list[str]:
    """Published versions of rewritten partitions, the oldest first."""
    return sorted(f.name for f in fsx.glob(spark, f"{root}/{VERSIONS}/live/*"))


def _not_replaced(spark: SparkSession, root: str, versions: list[str], found: DataFrame) -> DataFrame:
    """``found`` (with dt, hr and file) without what comes from files that a version replaced."""
    old = spark.read.schema("dt_of string, hr_of string, file_of string").parquet(*[f"{root}/{VERSIONS}/replaced/{v}" for v in versions])
    same = F.col("dt").eqNullSafe(F.col("dt_of")) & F.col("hr").eqNullSafe(F.col("hr_of")) & (F.col("file") == F.col("file_of"))
    return found.join(old, same, "left_anti")


def data_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per live data file of the table: dt, hr, file, path, size and commit time.

    Comes from the folder listing (or a stream's own list of files); no file is opened.
    """
    root = root.rstrip("/")
    value = lambda name: F.nullif(F.regexp_extract("path", f"/{name}=([^/]*)/", 1), F.lit(NULL_PARTITION))
    columns = [
        value("dt").alias("dt"),
        value("hr").alias("hr"),
        F.substring_index("path", "/", -1).alias("file"),
        "path",
        F.col("length").alias("size"),
        F.col("modificationTime").alias("committed"),
    ]
    files = spark.read.format("binaryFile").load(root).select(columns)
    versions = live_versions(spark, root)
    if not versions:
        return files
    rows = f"{root}/{VERSIONS}/rows"
    newer = spark.read.format("binaryFile").option("basePath", rows).load([f"{rows}/version={v}" for v in versions])
    return _not_replaced(spark, root, versions, files.unionByName(newer.select(columns)))


def _stored_rows(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows, each with its file's name and its place in the file.

    Once partitions have been rewritten, the live files are picked from the listing, so
    that files which a version replaced are not opened.
    """
    root = root.rstrip("/")
    columns = [*LANDED_COLUMNS, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    reader = spark.read.schema(LANDED_SCHEMA)
    if not live_versions(spark, root):
        return reader.parquet(root).select(columns)
    rewritten = f"/{VERSIONS}/rows/"
    live = [r["path"] for r in data_files(spark, root).select("path").collect()]
    parts = []
    for base, paths in (
        (root, [p for p in live if rewritten not in p]),
        (f"{root}{rewritten}", [p for p in live if rewritten in p]),
    ):
        if paths:
            parts.append(spark.read.schema(LANDED_SCHEMA).option("basePath", base).parquet(*paths).select(columns))
    return reduce(DataFrame.unionByName, parts) if parts else reader.parquet(root).select(columns).limit(0)


def mark_partition_values(spark: SparkSession, root: str, partitions: list[tuple[str | None, str | None]]) -> None:
    """Write ``_SUCCESS`` into the folders of the given (dt, hr) values.

    Marker files are created from a small thread pool: each is one metadata
    call to the file system, and they are independent of each other.
    """
    folders = [
        f"{root.rstrip('/')}/dt={dt or NULL_PARTITION}/hr={hr or NULL_PARTITION}" for dt, hr in partitions
    ]
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(lambda folder: fsx.touch(spark, f"{folder}/{MARKER}"), folders))


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed table, dt and hr read as strings (the null partition as null)."""
    return _stored_rows(spark, root).select(*LANDED_COLUMNS)


def hour_range_filter(first: tuple[str, str], last: tuple[str, str]):
    """Predicate on (dt, hr) between ``first`` and ``last`` inclusive, compared as strings.

    Only partition columns are referenced, so the reader prunes folders outside
    the range before listing files.
    """
    dt, hr = F.col("dt"), F.col("hr")
    after = (dt > first[0]) | ((dt == first[0]) & (hr >= first[1]))
    before = (dt < last[0]) | ((dt == last[0]) & (hr <= last[1]))
    return after & before


def read_landed_hours(spark: SparkSession, root: str, first: tuple[str, str], last: tuple[str, str]) -> DataFrame:
    """Landed rows whose (dt, hr) lies in [first, last]; null partitions lie outside."""
    return read_landed(spark, root).filter(hour_range_filter(first, last))


def partition_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: rows, data files and largest file size."""
    rows = read_landed(spark, root).groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("rows"))
    files = data_files(spark, root).groupBy(F.col("dt").alias("dt_of"), F.col("hr").alias("hr_of"))
    files = files.agg(F.count(F.lit(1)).alias("files"), F.max("size").alias("max_file_bytes"))
    same = F.col("dt").eqNullSafe(F.col("dt_of")) & F.col("hr").eqNullSafe(F.col("hr_of"))
    return rows.join(files, same).select("dt", "hr", "rows", "files", "max_file_bytes")


def partition_file_ages(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: data files and the first and last file commit time.

    A late hour keeps receiving files long after its own end; the gap between
    the hour and its last commit shows how late data arrives.
    """
    return data_files(spark, root).groupBy("dt", "hr").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("committed").alias("first_commit"),
        F.max("committed").alias("last_commit"),
    )


def partition_markers(spark: SparkSession, root: str) -> DataFrame:
    """(dt, hr, marked) for every partition folder that holds data files."""
    root = root.rstrip("/")
    places = [f"{top}/dt=*/hr=*/{MARKER}" for top in (root, f"{root}/{VERSIONS}/rows/version=*")]
    marked = [(m.path.rsplit("/", 1)[0],) for place in places for m in fsx.glob(spark, place)]
    markers = spark.createDataFrame(marked, "folder string").withColumn("marked", F.lit(True))
    folders = data_files(spark, root).select("dt", "hr", F.regexp_replace("path", "/[^/]*$", "").alias("folder")).distinct()
    return folders.join(markers, "folder", "left").select("dt", "hr", F.coalesce("marked", F.lit(False)).alias("marked"))


def _publish(spark: SparkSession, root: str, replaced: DataFrame, write: Callable[[DataFrame, str], None]) -> None:
    """Put a new version in place of the ``replaced`` files (rows of :func:`data_files`).

    ``write`` gets the list of these files, as stored, and the folder for the new rows.
    Readers follow the version from the moment its marker exists, which is written last.
    One version may be written at a time.
    """
    version = f"{len(live_versions(spark, root)):08d}-{uuid.uuid4().hex[:12]}"
    store = f"{root}/{VERSIONS}"
    listed = f"{store}/replaced/{version}"
    replaced.select(F.col("dt").alias("dt_of"), F.col("hr").alias("hr_of"), F.col("file").alias("file_of")).write.parquet(listed)
    write(spark.read.parquet(listed), f"{store}/rows/version={version}")
    fsx.touch(spark, f"{store}/live/{version}")


def replace_day(spark: SparkSession, landed_day: DataFrame, root: str, day: str, **write_args) -> None:
    """Replace every hour of ``dt=day`` by the rows of ``landed_day``.

    The table may belong to a running stream: rows that it lands later are added to
    the new version of the day.
    """
    root = root.rstrip("/")
    files = data_files(spark, root).filter(F.col("dt") == day)
    # kept, since it is counted before it is written, and the source may be far larger than a day
    rows = landed_day.filter(F.col("dt") == day).persist()
    try:
        _publish(spark, root, files, lambda _, folder: write_landed(rows, folder, **write_args))
    finally:
        rows.unpersist()


def partitions_to_compact(files: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES) -> list[tuple]:
    """(dt, hr, bytes) of partitions with more files than their size needs, or too large ones."""
    sizes = files.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.max("size").alias("largest"))
    many = F.col("files") > F.ceil(F.col("bytes") / target_file_bytes) + 1
    # rewritten files come out a little smaller, which must not ask for another run
    small = (F.col("files") > 1) & (F.col("bytes") < 0.8 * target_file_bytes)
    chosen = sizes.filter(many | small | (F.col("largest") > 1.1 * target_file_bytes)).orderBy("dt", "hr")
    return [(r["dt"], r["hr"], r["bytes"]) for r in chosen.collect()]


def compact_partitions(spark: SparkSession, root: str, target_file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Rewrite partitions whose files are too many or too large for their size.

    A partition of B bytes is written to ceil(B / target) files; rows never change.
    Many small files are larger than their rows need, so what was written is measured
    and, if needed, written once more. Returns the partitions rewritten, none if
    nothing was to do. The table may belong to a running stream.
    """
    root = root.rstrip("/")
    done: list[str] = []
    for _ in range(2):
        files = data_files(spark, root)
        sizes = partitions_to_compact(files, target_file_bytes)
        if not sizes:
            break
        names = [f"dt={dt or NULL_PARTITION}/hr={hr or NULL_PARTITION}" for dt, hr, _ in sizes]
        chosen = F.concat(
            F.lit("dt="), F.coalesce("dt", F.lit(NULL_PARTITION)), F.lit("/hr="), F.coalesce("hr", F.lit(NULL_PARTITION))
        ).isin(names)

        def write(replaced: DataFrame, folder: str) -> None:
            same = F.col("dt").eqNullSafe(F.col("dt_of")) & F.col("hr").eqNullSafe(F.col("hr_of")) & (F.col("file") == F.col("file_of"))
            rows = _stored_rows(spark, root).filter(chosen).join(replaced, same, "left_semi")
            place = F.hash("file").cast("bigint") + F.col("row")  # deals rows evenly
            _write_partitions(rows, sizes, folder, "append", target_file_bytes, place)

        _publish(spark, root, files.filter(chosen), write)
        done += [name for name in names if name not in done]
    return done

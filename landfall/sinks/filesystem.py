"""Small Hadoop FileSystem helpers (work on local paths and object stores alike).

Only metadata operations run here, on the driver: listing partition folders,
writing empty marker files and deleting temporary folders. Data never passes through.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class FileInfo:
    path: str
    name: str
    size: int
    mtime: int
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(FileInfo(sp.toString(), sp.getName(), st.getLen(), st.getModificationTime(), st.isDirectory()))
    return out


def glob(spark: SparkSession, pattern: str) -> list[FileInfo]:
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return [
        FileInfo(st.getPath().toString(), st.getPath().getName(), st.getLen(), st.getModificationTime(), st.isDirectory())
        for st in found
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create (or replace) an empty file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, recursive))

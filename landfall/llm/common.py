"""Helpers shared by the text operators: reading whole texts as bytes, batch by
batch, and cutting a plan at a table in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.settings import new_work_path
from landfall.sources.tables import table_path

# A-Z in lower case, every other byte as it is.
ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

# The same, with every ASCII character that is no letter or digit as a space: a
# split then gives words of letters, digits and any non-ASCII characters.
WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in ASCII_LOWER
)

# Bytes of text handled at once inside a task; a longer text is a slice of its own.
SLICE_BYTES = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the shared folder and read again.

    Later steps start from the files, so they survive lost executors and do not
    repeat the work before them.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of ``texts`` as (first, end), each of about ``limit`` bytes at most."""
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def text_bytes(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def map_texts(
    docs: DataFrame,
    measure: Callable[..., list],
    fields: list[T.StructField],
    keys: list[str],
    inputs: list[str] = ["text"],
) -> DataFrame:
    """The ``keys`` columns with ``fields`` computed from whole texts.

    ``measure`` gets a list of texts (bytes, null as empty) and, for each further
    column of ``inputs``, its list of values. It returns one list or array per
    field. Only the named columns are read, so others may have any name or type.
    """
    schema = T.StructType([docs.schema[k] for k in keys] + fields)
    names = [f"k{i}" for i in range(len(keys))]
    types = to_arrow_schema(schema).types[len(keys) :]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(len(keys)))
            others = [batch.column(i).to_pylist() for i in range(len(keys) + 1, batch.num_columns)]
            for a, b in slices(texts):
                made = measure(texts[a:b], *(x[a:b] for x in others))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(a, b - a) for i in range(len(keys))] + [pa.array(x, t) for x, t in zip(made, types)],
                    names=schema.names,
                )

    chosen = [docs[k].alias(n) for k, n in zip(keys, names)]
    chosen += [docs[c].alias(f"v{i}") for i, c in enumerate(inputs)]
    return docs.select(chosen).mapInArrow(run, schema)


def keep_texts(docs: DataFrame, good: Callable[..., list[bool]], inputs: list[str]) -> DataFrame:
    """The rows of ``docs`` whose text (and further ``inputs``) ``good`` accepts, all columns kept."""
    at = [docs.columns.index(c) for c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(at[0]))
            others = [batch.column(i).to_pylist() for i in at[1:]]
            for a, b in slices(texts):
                kept = good(texts[a:b], *(x[a:b] for x in others))
                yield batch.slice(a, b - a).filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def long(name: str) -> T.StructField:
    return T.StructField(name, T.LongType())


def double(name: str) -> T.StructField:
    return T.StructField(name, T.DoubleType())


def string(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def boolean(name: str) -> T.StructField:
    return T.StructField(name, T.BooleanType())


def joined_sha256(values: Column) -> Column:
    """SHA-256, in lowercase hex, of an array of strings joined by commas."""
    return F.sha2(F.concat_ws(",", values), 256)

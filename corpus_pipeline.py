"""From crawled documents to packed training sequences, stage by stage.

Each stage works on the documents that the one before it kept, and its result is
written to the shared folder before the next one starts. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.common import read_table, saved
from landfall.llm.decontaminate import keep_clean
from landfall.llm.packing import pack_documents
from landfall.llm.quality import keep_good
from landfall.llm.secrets import keep_without_secrets
from landfall.llm.simhash import keep_one_of_each

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents with passages of the benchmark."""
    return keep_clean(docs, read_table(spark, folder, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold secrets."""
    return keep_without_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed sequences."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs

"""Ready-to-run jobs over a folder of tables (documents, pages, benchmark, labels).

Each takes a SparkSession and the folder, runs one operator over its whole table
and returns a row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import (
    byte_bpe,
    decontaminate,
    hard_negatives,
    licences,
    main_text,
    packing,
    quality,
    repeats,
    secrets,
    simhash,
    toxicity,
    url_filter,
    word_runs,
)
from landfall.llm.common import joined_sha256, read_table, saved

SITE_RULES = tuple(
    url_filter.Rule(text, verdict)
    for text, verdict in (
        ("com/", "allow"),
        ("example.com/en/", "block"),
        ("www.example.com/en/", "allow"),
        ("net/es/", "block"),
        ("net/fr/", "block"),
    )
)

LICENCE_PHRASES = (
    licences.Template("mit", "under the mit license"),
    licences.Template("apache-2", "apache license version 2"),
    licences.Template("cc-by-nc", "cc by nc"),
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the labels (by a checksum of doc_id) is
    held out from training, to measure the accuracy on."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = documents(spark, folder)
    model = toxicity.train_on(docs, read_table(spark, folder, "labels").filter(~held_out))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the site rules and, beyond them, the unwanted sites."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), (*SITE_RULES, *url_filter.UNWANTED))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.main_text(read_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(documents(spark, folder))


def quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word counts, tokeniser fertility and verdict."""
    return quality.quality_report(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps without the passages that earlier documents have."""
    found = repeats.remove_repeats(documents(spark, folder))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, and where the common phrases stand."""
    found = licences.licence_labels(documents(spark, folder), LICENCE_PHRASES)
    return found.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        F.concat_ws(",", "phrase_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(documents(spark, folder))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that it shares with benchmark items."""
    found = decontaminate.benchmark_matches(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        joined_sha256(F.col("items")).alias("items_sha256"),
        decontaminate.contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, by kind and place."""
    found = secrets.find_secrets(documents(spark, folder))
    known = F.filter("secrets", lambda s: s["kind"] != "tagged")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    written = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        joined_sha256(written(known)).alias("base_sha256"),
        F.concat_ws(",", written(F.col("secrets"))).alias("spans"),
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    # as a table of its own, so that encoding and decoding never run side by side in a task
    found = byte_bpe.decode_tokens(saved(byte_bpe.encode_texts(documents(spark, folder)), "tokens"))
    return found.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hard_negatives_of(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def word_run_report(docs: DataFrame) -> DataFrame:
    """Per document, the run with the most repeats, and digests of all runs and of the text without them."""
    # negative, so that the least is the run with the most repeats, then the earliest
    ordered = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("repeats"), r["start"], r["period"], r["length"]))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    found = word_runs.collapse_runs(docs).withColumn("best", F.array_min(ordered))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

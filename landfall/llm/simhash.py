"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

1. Each text gets a 64-bit fingerprint of its word shingles.
2. Fingerprints are cut into six blocks. Two that differ in at most four bits agree
   in at least two whole blocks, so every fingerprint goes to the 15 shards named by
   its pairs of blocks, and no link is lost. Distinct fingerprints count once, which
   keeps groups of exact copies out of the search.
3. Each shard becomes a BK-tree: children hang below their parent by their Hamming
   distance to it, and a search follows only edges within the radius. Shards above
   ``TREE_SIZE`` are split into several trees, each sent to all chunks of the shard.
4. A task passes on a spanning forest of the links that it found, not all pairs.
   Joining the forests gives the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import ASCII_LOWER, long, map_texts, saved
from landfall.llm.components import join_groups, spanning_labels

SHINGLE_WORDS = 4
MAX_BITS = 4
TREE_SIZE = 2048  # fingerprints in one tree
QUERY_CHUNK = 512  # fingerprints that search at once
MAX_SHINGLES = 1 << 16  # shingles counted at once


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64 bits that are set in over half the shingles' hashes; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    n = len(words) - size + 1
    pairs = zip(starts[:n].tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in pairs), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, MAX_SHINGLES):
        bits = np.unpackbits(hashes[i : i + MAX_SHINGLES].astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


class Forest:
    """BK-trees over ``codes``, one for each run of equal ``shard`` values.

    ``edge`` holds parent * 65 + distance in rising order, and ``child`` the node
    below each edge.
    """

    def __init__(self, codes: np.ndarray, shard: np.ndarray) -> None:
        self.codes = codes
        first = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        self.root = np.repeat(first, np.diff(np.append(first, len(codes))))
        waiting = np.setdiff1d(np.arange(len(codes)), first)
        at = self.root[waiting]
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(waiting):
            edge = at * 65 + np.bitwise_count(codes[waiting] ^ codes[at])
            new, place, of = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(new)
            children.append(waiting[place])
            at = waiting[place][of]  # go below the node that took the edge
            stay = at != waiting
            waiting, at = waiting[stay], at[stay]
        self.edge, self.child = np.concatenate(edges), np.concatenate(children)
        order = np.argsort(self.edge)
        self.edge, self.child = self.edge[order], self.child[order]

    def search(self, codes: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of (place in ``codes``, node) at most ``radius`` bits apart, level by level."""
        query, node = np.arange(len(codes)), root
        while len(query):
            far = np.bitwise_count(codes[query] ^ self.codes[node]).astype(np.int64)
            near = far <= radius
            yield query[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(far - radius, 0))
            n = np.searchsorted(self.edge, node * 65 + np.minimum(far + radius, 64), "right") - low
            query = np.repeat(query, n)
            node = self.child[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(query))]


def linked(codes: np.ndarray, shard: np.ndarray, in_tree: np.ndarray, asks: np.ndarray, radius: int) -> np.ndarray:
    """A group label for each of ``codes`` (sorted by shard), from searches within shards."""
    labels = np.arange(len(codes))
    members = np.flatnonzero(in_tree)
    forest = Forest(codes[members], shard[members])
    place = np.searchsorted(shard[members], shard)
    askers = np.flatnonzero(asks & (place < len(members)))
    for i in range(0, len(askers), QUERY_CHUNK):
        own = askers[i : i + QUERY_CHUNK]
        for query, node in forest.search(codes[own], place[own], radius):
            labels = spanning_labels(labels, own[query], members[node])
    return labels


def find_links(shards: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``radius`` bits of each other.

    ``shards`` has shard, code, in_tree and asks, with each shard in one partition
    and sorted by it.
    """

    def links(rows: pa.Table) -> pa.RecordBatch:
        shard, code, in_tree, asks = (rows.column(i).to_numpy() for i in range(4))
        labels = linked(code.view(np.uint64), shard, in_tree, asks, radius)
        # the same fingerprint stands in several shards: its places belong together
        order = np.argsort(code, kind="stable")
        same = code[order][1:] == code[order][:-1]
        labels = spanning_labels(labels, order[1:][same], order[:-1][same])
        found = np.unique(np.stack([code, code[labels]], 1)[code != code[labels]], axis=0).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            shard = held.column(0).to_numpy()
            end = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0  # the last shard may go on
            if end:
                yield links(held.slice(0, end).combine_chunks())
                held = held.slice(end)
        if held is not None and held.num_rows:
            yield links(held.combine_chunks())

    return shards.mapInArrow(run, "a long, b long")


def shards_of(codes: DataFrame, radius: int) -> DataFrame:
    """The shards to search for each distinct fingerprint, large ones split into trees."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [
        F.shiftrightunsigned("code", cuts[i]).bitwiseAND((1 << (cuts[i + 1] - cuts[i])) - 1) for i in range(blocks)
    ]
    keys = [
        F.lit(n << 26) + F.shiftleft(block[i], 13) + block[j] for n, (i, j) in enumerate(combinations(range(blocks), 2))
    ]
    placed = codes.select("code", F.explode(F.array(*keys)).alias("key"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    trees = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    chunk = F.pmod(F.xxhash64("code"), F.col("trees")).cast("int")
    met = (
        placed.join(sizes, "key")
        .withColumn("trees", trees)
        .withColumn("own", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )
    return met.select(
        F.xxhash64("key", "low", "high").alias("shard"),
        "code",
        (F.col("own") == F.col("low")).alias("in_tree"),
        (F.col("own") == F.col("high")).alias("asks"),
    )


def grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One row per document: doc_id, a hash of its text, its fingerprint (``code``), and
    ``first``, the smallest doc_id and hash of its group."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    prints = saved(
        map_texts(texts, lambda own: [[fingerprint(t, shingle_words) for t in own]], [long("code")], ["doc_id", "text_hash"]),
        "fingerprints",
    )
    named_row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    codes = saved(prints.groupBy("code").agg(F.min(named_row).alias("first")), "codes")
    shards = shards_of(codes, max_bits).repartition("shard").sortWithinPartitions("shard")
    groups = join_groups(find_links(shards, max_bits))
    named = codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "first", F.coalesce("root", "code").alias("root")
    )
    roots = named.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(named.drop("first").join(roots, "root").select("code", "first"), "code")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id that links reach. Texts without words
    (null ones too) have fingerprint zero and are linked like any other. Null
    doc_ids get a row but name no group. ``max_bits`` can be up to 4.
    """
    return grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the first document (by doc_id) of each group, all columns kept.

    Where several texts share a doc_id, each is judged on its own. A row that repeats
    another's doc_id and text goes too. Rows without a doc_id cannot be named as part of
    a group and stay.
    """
    marked = grouped(docs, shingle_words, max_bits).filter("doc_id IS NOT NULL")
    named = marked.select(F.col("doc_id").alias("id_of"), F.col("text_hash").alias("hash_of"), (F.struct("doc_id", "text_hash") == F.col("first")).alias("stays"))
    same = (docs["doc_id"] == F.col("id_of")) & (F.xxhash64(docs["text"]) == F.col("hash_of"))
    kept = docs.join(named.filter("NOT stays").select("id_of", "hash_of").distinct(), same, "left_anti")
    repeated = saved(named.filter("stays").groupBy("id_of", "hash_of").count().filter("count > 1").drop("count"), "repeated_rows")
    twice = kept.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, same, "left_anti").unionByName(twice)

"""Benchmark passages in training text, found with suffix arrays of the training text.

Each task takes its documents shard by shard, numbers the words that the benchmark
also has, and sorts the word positions by the words that follow them. Every window
of every benchmark item is then looked up by binary search. Windows that match one
after another are joined, which gives the longest verbatim matches and their places.

The benchmark goes to the tasks in parts of bounded size. With several parts, the
matches of each are kept under a digest of the text, and joined at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.llm.common import WORD_BYTES, keep_texts, long, map_texts, saved

WINDOW = 13  # words
PART_BYTES = 8_000_000  # benchmark text that a task holds at once, about
BLOCK = 200_000  # windows looked up at once

MATCH = T.StructType([T.StructField("item_id", T.StringType()), long("first_word"), long("n_words")])
FIELDS = [
    long("n_words"),
    long("n_hit"),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("matches", T.ArrayType(MATCH)),
]


@dataclass
class Windows:
    """All distinct windows of the benchmark, ready for binary search.

    ``ids`` holds the items' words by number, with gaps between items. Equal windows
    stand next to each other in ``places``: window w has those from ``first[w]`` to
    ``first[w + 1]``, and ``size[w]`` words.
    """

    numbers: dict[bytes, int]  # of the benchmark's words, from 1
    width: int
    ids: np.ndarray
    places: np.ndarray
    first: np.ndarray
    size: np.ndarray
    start: np.ndarray  # where each text begins in ids
    items: list[int]  # the item of each text
    names: list[str | None]  # the items' ids


def sort_keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    return np.ascontiguousarray(numbers, ">u4").view(f"S{4 * numbers.shape[1]}").ravel()


def windows_of(items: list[tuple[str | None, bytes]], width: int) -> Windows:
    """Texts with the same id are one item; each text without an id is an item of its own."""
    numbers: dict[bytes, int] = {}
    known: dict[str, int] = {}
    names: list[str | None] = []
    owners, streams, starts, places, sizes, at = [], [], [], [], [], 0
    for item, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in text.translate(WORD_BYTES).split()]
        if not ids:
            continue
        number = len(names) if item is None else known.setdefault(item, len(names))
        if number == len(names):
            names.append(item)
        size = min(width, len(ids))
        owners.append(number)
        starts.append(at)
        places.append(np.arange(at, at + len(ids) - size + 1))
        sizes.append(np.full(len(places[-1]), size))
        streams.append(np.array(ids + [0] * width, np.uint32))
        at += len(streams[-1])
    if not names:
        none = np.zeros(0, np.int64)
        return Windows(numbers, width, none, none, np.zeros(1, np.int64), none, none, [], [])
    ids, place, size = np.concatenate(streams), np.concatenate(places), np.concatenate(sizes)
    keys = sort_keys(np.lib.stride_tricks.sliding_window_view(ids, width)[place])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return Windows(
        numbers, width, ids, place[order], np.append(first, len(order)), size[order][first], np.array(starts), owners, names
    )


def bounds(windows: Windows, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest suffix that starts with each of the windows a to b."""
    low = np.lib.stride_tricks.sliding_window_view(windows.ids, windows.width)[windows.places[windows.first[a:b]]]
    high = np.where(np.arange(windows.width) < windows.size[a:b, None], low, 2**32 - 1).astype(np.uint32)
    return sort_keys(low), sort_keys(high)


def find(texts: list[bytes], windows: Windows) -> list:
    """The columns of ``benchmark_matches`` for one shard of texts."""
    words = [t.translate(WORD_BYTES).split() for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(texts))
    start = np.cumsum(n_words + 1) - n_words - 1  # a gap after each text
    known = windows.numbers
    ids = np.zeros(int(n_words.sum()) + len(texts) + windows.width, np.uint32)
    for at, own in zip(start.tolist(), words):
        ids[at : at + len(own)] = [known.get(w, 0) for w in own]
    items: list[list[str]] = [[] for _ in texts]
    matches: list[list[dict]] = [[] for _ in texts]
    edge = np.zeros(len(ids) + 1, np.int64)
    if len(windows.size):
        gaps = np.flatnonzero(ids == 0)
        at = np.flatnonzero(ids)
        at = at[gaps[np.searchsorted(gaps, at)] - at >= windows.size.min()]  # no shorter suffix can match
        keys = sort_keys(np.lib.stride_tricks.sliding_window_view(ids, windows.width)[at])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], at[order]
        first, end = np.zeros((2, len(windows.size)), np.int64)
        for a in range(0, len(first), BLOCK):
            low, high = bounds(windows, a, min(a + BLOCK, len(first)))
            first[a : a + BLOCK] = np.searchsorted(keys, low)
            end[a : a + BLOCK] = np.searchsorted(keys, high, "right")
        starts: dict[tuple[int, int, int], list[tuple[int, int]]] = defaultdict(list)
        hits: list[set[int]] = [set() for _ in texts]
        for w in np.flatnonzero(end > first):
            found = suffixes[first[w] : end[w]]
            size = int(windows.size[w])
            np.add.at(edge, found, 1)
            np.add.at(edge, found + size, -1)
            of = np.searchsorted(start, found, "right") - 1
            places = windows.places[windows.first[w] : windows.first[w + 1]]
            text = np.searchsorted(windows.start, places, "right") - 1
            same = list(zip(text.tolist(), (places - windows.start[text]).tolist()))
            for doc, place in zip(of.tolist(), (found - start[of]).tolist()):
                for t, i in same:
                    starts[doc, t, place - i].append((place, size))
        for (doc, t, _), own in starts.items():
            item = windows.names[windows.items[t]]
            hits[doc].add(windows.items[t])
            own.sort()
            run = own[0][0]
            for (place, size), after in zip(own, [*own[1:], (None, 0)]):
                if after[0] != place + 1:
                    matches[doc].append({"item_id": item, "first_word": run, "n_words": place + size - run})
                    run = after[0]
        for doc, own in enumerate(matches):
            own.sort(key=lambda m: (m["first_word"], m["item_id"] or "", m["n_words"]))
            items[doc] = sorted((windows.names[i] for i in hits[doc]), key=lambda name: (name is None, name))
    hit = np.concatenate([[0], np.cumsum(np.cumsum(edge)[:-1] > 0)])
    return [n_words, hit[start + n_words] - hit[start], items, matches]


def read_windows(benchmark: DataFrame, width: int) -> tuple[int, Iterator[Windows]]:
    """How many parts of about ``PART_BYTES`` of text the benchmark has, at least one, and
    the windows of each. All texts of an item are in the same part.
    """
    rows = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // PART_BYTES))
    part = F.pmod(F.xxhash64(F.coalesce("item_id", "text")), F.lit(parts))

    def read(i: int) -> Windows:
        own = rows.filter(part == i).distinct().collect()
        return windows_of(sorted(((r[0], bytes(r[1])) for r in own), key=lambda r: (r[0] or "", r[1])), width)

    return parts, map(read, range(parts))


def digest(docs: DataFrame) -> Column:
    return F.sha2(docs["text"].cast("binary"), 256)


def covered(texts: list[bytes], matches: list[list[dict] | None]) -> list:
    """n_words and n_hit of texts whose matches are known."""
    n_words = [len(t.translate(WORD_BYTES).split()) for t in texts]
    n_hit = []
    for own in matches:
        hit, end = 0, 0
        for m in sorted(own or [], key=lambda m: m["first_word"]):
            after = m["first_word"] + m["n_words"]
            hit += max(0, after - max(end, m["first_word"]))
            end = max(end, after)
        n_hit.append(hit)
    return [np.array(n_words, np.int64), np.array(n_hit, np.int64)]


def matches_by_digest(docs: DataFrame, parts: Iterator[Windows]) -> DataFrame:
    """(digest, items, matches) for each text with matches in any part of the benchmark."""
    texts = docs.select(docs["text"], digest(docs).alias("digest"))
    found = []
    for windows in parts:
        own = map_texts(texts, lambda t, windows=windows: find(t, windows)[2:], FIELDS[2:], ["digest"])
        found.append(saved(own.filter("size(matches) > 0").dropDuplicates(["digest"]), "benchmark_part"))
    joined = lambda name: F.flatten(F.collect_list(name)).alias(name)
    return reduce(DataFrame.unionByName, found).groupBy("digest").agg(joined("items"), joined("matches"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """One row per document: n_words, n_hit, items and matches.

    ``matches`` are the longest runs of words shared with an item, each of
    ``width`` words or more; an item of fewer words must occur as a whole. n_hit
    counts the document's words inside them. Words are compared without regard to
    A-Z case and punctuation. Null texts have no words; items without words match
    nothing; an item without an id matches like any other and stands as null in
    ``items``; repeated rows get a row each.
    """
    n_parts, parts = read_windows(benchmark, width)
    if n_parts == 1:
        windows = next(parts)
        return map_texts(docs, lambda texts: find(texts, windows), FIELDS, ["doc_id"])
    found = matches_by_digest(docs, parts)
    texts = docs.select(docs["doc_id"], docs["text"], digest(docs).alias("digest")).join(found, "digest", "left")
    none = lambda name: F.coalesce(name, F.array().cast(found.schema[name].dataType))
    # places in order, as with a single part
    ordered = F.array_sort(F.transform(none("matches"), lambda m: F.struct(m["first_word"], m["item_id"], m["n_words"])))
    texts = texts.withColumn("items", F.array_sort(none("items"))).withColumn("in_order", ordered)
    again = F.transform("in_order", lambda m: F.struct(m["item_id"], m["first_word"], m["n_words"]))
    texts = texts.withColumn("matches", again.cast(T.ArrayType(MATCH)))
    counted = map_texts(texts, covered, FIELDS[:2], ["doc_id", "items", "matches"], ["text", "matches"])
    return counted.select("doc_id", "n_words", "n_hit", "items", "matches")


def contaminated(n_words: np.ndarray, n_hit: np.ndarray) -> np.ndarray:
    """True where at least one word in twenty is part of a match."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def keep_clean(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns."""
    n_parts, parts = read_windows(benchmark, width)
    if n_parts == 1:
        windows = next(parts)
        return keep_texts(docs, lambda texts: ~contaminated(*find(texts, windows)[:2]), ["text"])
    found = matches_by_digest(docs, parts)
    texts = docs.select(docs["text"], digest(docs).alias("digest")).dropDuplicates(["digest"]).join(found, "digest")
    counted = map_texts(texts, covered, FIELDS[:2], ["digest"], ["text", "matches"])
    bad = counted.filter(contaminated(F.col("n_words"), F.col("n_hit"))).select(F.col("digest").alias("bad_digest"))
    return docs.join(bad, digest(docs) == bad["bad_digest"], "left_anti")

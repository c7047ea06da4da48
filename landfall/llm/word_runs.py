"""Stretches of a text in which the same few words come again and again.

1. Prefix doubling ranks the suffixes of each text, counted in words; after the first
   rounds only suffixes that share their beginning with another take part.
2. The common prefixes of neighbouring suffixes are worked off from the longest down:
   each unites two classes of suffixes, kept by union-find, with the positions of a
   class in order. Two positions that become neighbours in their class start the same
   words. If they lie no further apart than a part of their common prefix, those words
   repeat at that distance: a run.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from landfall.llm.common import long, map_texts, string

MIN_WORDS = 6  # words of the shortest run
MIN_REPEATS = 4  # times that a run's words come


def suffix_ranks(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The rank of every suffix of ``codes``, and which suffixes share ``least`` codes
    or more (at times fewer, but at least half as many) with another."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], codes[order][1:] != codes[order][:-1]]))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, n)))
    tied, shared, width = np.arange(n), np.ones(n, bool), 1
    while True:
        own = np.bincount(rank[tied], minlength=n)
        tied = tied[own[rank[tied]] > 1]
        if width <= least:
            shared = np.zeros(n, bool)
            shared[tied] = True
        if not len(tied):
            return rank, shared
        after = tied + width
        key = rank[tied] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        group = rank[tied]
        place = np.arange(len(tied))
        first = lambda x: np.maximum.accumulate(np.where(np.concatenate([[True], x[1:] != x[:-1]]), place, 0))
        rank[tied] = group + first(key) - first(group)
        width *= 2


def common_prefixes(codes: list[int], rank: list[int], suffix: list[int], shared: list[int]) -> list[tuple[int, int]]:
    """(length, rank) of the prefix that each of the ``shared`` suffixes has in common
    with the one ranked before it."""
    found, held, last, n = [], 0, -2, len(codes)
    for i in shared:
        held = held - 1 if i == last + 1 and held else 0
        last = i
        if not rank[i]:
            held = 0
            continue
        a, b = i + held, suffix[rank[i] - 1] + held
        while a < n and b < n and codes[a] == codes[b]:
            a += 1
            b += 1
        held = a - i
        found.append((held, rank[i]))
    return found


def find_runs(codes: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs in ``codes``, by start and period.

    A run is as long as its period allows, has no shorter period, and counts from
    ``min_words`` codes and ``min_repeats`` (two at least) periods on.
    """
    # the common prefix of a run's start and the place one period later lacks one period
    least = min(max((min_repeats - 1) * period, min_words - period) for period in range(1, min_words + 1))
    rank, shared = suffix_ranks(codes, least)
    if not shared.any():
        return np.empty((0, 3), np.int64)
    suffix = np.empty(len(codes), np.int64)
    suffix[rank] = np.arange(len(codes))
    word, at = codes.tolist(), suffix.tolist()
    common = [x for x in common_prefixes(word, rank.tolist(), at, np.flatnonzero(shared).tolist()) if x[0] >= least]
    common.sort(reverse=True)
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    seeds = []
    for length, r in common:
        few, many = root(r - 1), root(r)
        positions, into = members.pop(few, None) or [at[few]], members.pop(many, None) or [at[many]]
        if len(positions) > len(into):
            few, many, positions, into = many, few, into, positions
        parent[few], members[many] = many, into
        reach = length // (min_repeats - 1)
        for x in positions:
            k = bisect(into, x)
            near = [(into[k - 1], x)] if k else []
            near += [(x, into[k])] if k < len(into) else []
            into.insert(k, x)
            for a, b in near:
                # what comes one word earlier must not repeat too, or the run starts there
                if b - a <= reach and b - a + length >= min_words and (not a or word[a - 1] != word[b - 1]):
                    seeds.append((a, b - a, b - a + length))
    runs, start, longest = [], -1, 0
    for a, period, length in sorted(seeds, key=lambda s: (s[0], s[1], -s[2])):
        if a != start:
            start, longest = a, 0
        if length > longest:  # else a multiple of a shorter period, or a part of the same run
            runs.append((a, length, period))
            longest = length
    return np.array(runs, np.int64).reshape(-1, 3)


def collapse_texts(texts: list[bytes], min_words: int, min_repeats: int) -> tuple[list, list]:
    """Runs of each text, and its words without the repeats, joined by single spaces."""
    words = [t.split() for t in texts]
    size = np.fromiter(map(len, words), np.int64, len(words))
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for own in words for w in own), np.int64, size.sum())
    # words of different texts are different, so no common prefix leaves its text
    found = find_runs(codes + np.repeat(np.arange(len(texts)), size) * len(numbers), min_words, min_repeats)
    base = np.cumsum(size) - size
    of = np.searchsorted(base, found[:, 0], "right") - 1
    runs: list[list[dict]] = [[] for _ in texts]
    for i, (start, length, period) in zip(of.tolist(), found.tolist()):
        runs[i].append({"start": start - int(base[i]), "length": length, "period": period})
    kept = []
    for own, spans in zip(words, runs):
        if spans:
            keep = np.ones(len(own), bool)
            for s in spans:
                keep[s["start"] + s["period"] : s["start"] + s["length"]] = False
            own = [own[i] for i in np.flatnonzero(keep)]
        kept.append(b" ".join(own).decode("utf-8", "replace"))
    return runs, kept


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per document: doc_id, runs and collapsed.

    ``runs`` has each run's start (word number from 0), length and period in words, by
    start and period; ``collapsed`` is the text without any word that a run has after its
    first period, joined by single spaces. Words are split at blanks and compared
    exactly. Null, empty and blank texts have no runs and an empty ``collapsed``;
    repeated rows give repeated rows; other columns are not read.
    """
    if min_repeats < 2:
        raise ValueError("a run has two periods at least")
    run = T.StructType([long("start"), long("length"), long("period")])
    fields = [T.StructField("runs", T.ArrayType(run)), string("collapsed")]
    return map_texts(docs, lambda texts: collapse_texts(texts, min_words, min_repeats), fields, ["doc_id"])

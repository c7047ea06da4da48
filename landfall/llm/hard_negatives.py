"""Hard negatives for contrastive training: for an anchor vector and each of its nearest
vectors of the same label, the nearest ones of other labels within a band of scores.

Vectors are cut into segments, and for each segment its mean and deviation are stored.
For two vectors, the products of their means plus or minus those of their deviations
bound the score, so most pairs can be ruled out from a few numbers each. What is left
is bounded again by shorter segments, and only then scored exactly.

All rows are searched for a stated set of anchors. The rows are dealt to cells of
bounded size; a cell's task holds a block of anchors and streams the cell's rows past
them, keeping the best few of each anchor. Only those travel on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.common import saved

SEGMENTS = (4, 16)  # segments of a vector, from the first bound to the last
ANCHORS = 20_000  # anchors in one block
ROWS = 200_000  # rows in one cell
SHARE = 128  # anchors scored at once

FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
WANT = ["vec_id", "label", "vector", "low", "high", "positive_id", "positive_score"]
NO_LIMIT = float("inf")


def greatest_score(a: np.ndarray, b: np.ndarray) -> float:
    """No inner product of vectors of the two groups, nor a part of it, is greater."""
    length = lambda vectors: float(np.sqrt((vectors.astype(np.float64) ** 2).sum(1)).max(initial=0))
    return length(a) * length(b) + 1


def number_type(greatest: float) -> type:
    """The fastest type that holds whole numbers up to ``greatest`` exactly."""
    return np.float32 if greatest < 2**24 else np.float64 if greatest < 2**53 else np.int64


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their products add up to bounds."""
    width = vectors.shape[1]
    cuts = np.unique(np.linspace(0, width, min(segments, width) + 1).astype(int))
    size = np.diff(cuts)
    values = vectors.astype(np.float64)
    mean = np.add.reduceat(values, cuts[:-1], 1) / size
    rest = values - np.repeat(mean, size, 1)
    return mean * np.sqrt(size), np.sqrt(np.add.reduceat(rest**2, cuts[:-1], 1))


def best_of(found: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The first ``keep`` of each want: higher scores first, then smaller ids."""
    ordered = found.sort_values(["want", "score", "found_id"], ascending=[True, False, True])
    return ordered[ordered.groupby("want").cumcount() < keep]


class Search:
    """The best rows so far for each want of a block of anchors.

    A want is an anchor with a band of scores, ``low`` to ``high``. Rows count if they
    share the anchor's label (``same``) or do not.
    """

    def __init__(self, wants: pd.DataFrame, keep: int, same: bool) -> None:
        self.wants, self.keep, self.same = wants.sort_values("vec_id", kind="stable").reset_index(drop=True), keep, same
        self.first = np.flatnonzero(~self.wants["vec_id"].duplicated().to_numpy())
        self.of = np.cumsum(~self.wants["vec_id"].duplicated().to_numpy()) - 1  # anchor of each want
        self.vectors = np.stack(self.wants["vector"].iloc[self.first])
        self.ids, self.labels = (self.wants[c].to_numpy()[self.first] for c in ("vec_id", "label"))
        self.least, self.most = self.wants["low"].to_numpy(float).copy(), self.wants["high"].to_numpy(float)
        self.levels = [summaries(self.vectors, n) for n in SEGMENTS]
        self.found = pd.DataFrame({"want": [], "found_id": [], "score": []}, dtype=np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Search a batch of rows, sorted by id."""
        greatest = greatest_score(self.vectors, vectors)
        exact, slack = number_type(greatest), 1 + greatest * 1e-12  # for the rounding of the bounds
        levels = [summaries(vectors, n) for n in SEGMENTS]
        hits = []
        for start in range(0, len(self.ids), SHARE):
            anchor, row = np.arange(start, min(start + SHARE, len(self.ids))), np.arange(len(ids))
            wants = np.flatnonzero((self.of >= start) & (self.of < start + SHARE))
            # between these scores, an anchor still has use for a row
            low, high = np.full(len(self.ids), NO_LIMIT), np.full(len(self.ids), -NO_LIMIT)
            np.minimum.at(low, self.of[wants], self.least[wants])
            np.maximum.at(high, self.of[wants], self.most[wants])
            for (mean, spread), (row_mean, row_spread) in zip(self.levels, levels):
                middle, reach = mean[anchor] @ row_mean[row].T, spread[anchor] @ row_spread[row].T + slack
                useful = (middle + reach >= low[anchor, None]) & (middle - reach <= high[anchor, None])
                anchor, row = anchor[useful.any(1)], row[useful.any(0)]
                if not len(anchor):
                    break
            if not len(anchor):
                continue
            score = self.vectors[anchor].astype(exact) @ vectors[row].astype(exact).T
            fits = ((self.labels[anchor, None] == labels[row]) == self.same) & (self.ids[anchor, None] != ids[row])
            fits &= (score >= low[anchor, None]) & (score <= high[anchor, None])
            place = np.searchsorted(anchor, self.of[wants])
            kept = (place < len(anchor)) & (anchor[np.minimum(place, len(anchor) - 1)] == self.of[wants])
            for want, at in zip(wants[kept], place[kept]):
                own = np.flatnonzero(fits[at] & (score[at] >= self.least[want]) & (score[at] <= self.most[want]))
                values = score[at, own]
                if len(own) > self.keep:
                    last = np.partition(values, -self.keep)[-self.keep]
                    above = own[values > last]
                    own = np.concatenate([above, own[values == last][: self.keep - len(above)]])
                if len(own):
                    hits.append((np.full(len(own), want), ids[row[own]], score[at, own].astype(np.int64)))
        if hits:
            new = pd.DataFrame(dict(zip(("want", "found_id", "score"), map(np.concatenate, zip(*hits)))))
            self.found = best_of(pd.concat([self.found, new]), self.keep)
            worst = self.found.groupby("want")["score"].agg(["min", "size"])
            full = worst.index[worst["size"] >= self.keep]
            self.least[full] = np.maximum(self.least[full], worst.loc[full, "min"])

    def result(self) -> pd.DataFrame:
        want = self.wants.iloc[self.found["want"]]
        columns = [want["vec_id"], want["positive_id"], want["positive_score"], self.found["found_id"], self.found["score"]]
        names = [field.split()[0] for field in FOUND.split(", ")]
        return pd.DataFrame(dict(zip(names, (c.to_numpy() for c in columns))))


def without_want(rows: DataFrame, low: float, high: float) -> DataFrame:
    """``rows`` with one band of scores for all and no positive."""
    band = [F.lit(low).alias("low"), F.lit(high).alias("high")]
    return rows.select("vec_id", "label", "vector", *band, *[F.lit(0).cast("long").alias(c) for c in ("positive_id", "positive_score")])


def nearest(rows: DataFrame, wants: DataFrame, keep: int, same: bool) -> DataFrame:
    """The ``keep`` best of all ``rows`` for each want, with their ``rank``.

    ``rows`` has vec_id, label and vector; ``wants`` has the columns ``WANT``.
    """
    n_rows, n_wants = rows.count(), wants.count()
    cells = max(1, ceil(n_rows / ROWS), min(rows.sparkSession.sparkContext.defaultParallelism, ceil(n_rows / 1000)))
    blocks = ceil(n_wants / ANCHORS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).cast("int")
    asked = wants.select(*WANT, own(blocks).alias("block"), every(cells).alias("cell"), F.lit(0).alias("kind"))
    given = without_want(rows, 0.0, 0.0).select("*", every(blocks).alias("block"), own(cells).alias("cell"), F.lit(1).alias("kind"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search, unit, waiting = None, None, []
        for batch in batches:
            for at, part in batch.groupby(["block", "cell"], sort=True):
                if at != unit:
                    if search:
                        yield search.result()
                    search, unit, waiting = None, at, []
                waiting.append(part[part["kind"] == 0])
                part = part[part["kind"] == 1]
                if len(part):  # the anchors of the unit have all come
                    part = part.sort_values("vec_id")
                    asks = pd.concat(waiting) if waiting else []
                    search, waiting = search or (Search(asks, keep, same) if len(asks) else None), []
                    if search:
                        search.add(part["vec_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["vector"]))
        if search:
            yield search.result()

    spread = asked.unionByName(given).repartition(cells * max(blocks, 1), "block", "cell")
    found = spread.sortWithinPartitions("block", "cell", "kind").mapInPandas(run, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and vector (components times ``scale``, rounded down) of the rows that take part."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label. Components are multiplied by ``scale``
    and rounded down; a score is the inner product of the results, and higher scores
    come first, ties by smaller vec_id. The positives of an anchor (a row that
    ``is_anchor`` accepts) are its first ``positives`` other rows of the same label. The
    negatives of each are the first ``negatives`` rows of other labels whose score lies
    between the two percentages of the positive's.

    Rows with a null id, label, vector or component, with a component that is not finite,
    or without components take no part. Of rows that share a vec_id, the first by label and
    vector counts. All vectors have the same length. Anchors without a positive or
    negative have no rows.
    """
    rows = saved(usable(vectors, scale), "vectors")
    anchors = rows.filter(is_anchor)
    best = nearest(rows, without_want(anchors, -NO_LIMIT, NO_LIMIT), positives, same=True)
    best = best.select(F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    best = saved(best, "positives")
    # the least and the greatest whole number within the band
    low = F.ceil(F.col("positive_score") * low_percent / 100).cast("double")
    high = F.floor(F.col("positive_score") * high_percent / 100).cast("double")
    wants = anchors.join(best, "vec_id").withColumns({"low": low, "high": high}).select(WANT)
    found = nearest(rows, wants.filter("low <= high"), negatives, same=False)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )

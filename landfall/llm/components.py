"""Connected groups of a graph whose links are spread over many tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.common import saved


def spanning_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (the smallest place in each group) after links between places a and b."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def join_groups(links: DataFrame) -> DataFrame:
    """(node, root) for each node in ``links`` (a, b); root is the group's smallest node.

    Each round ties all neighbours of a node to the smallest of them, first those
    above the node and then those below it, until only stars are left. The number
    of rounds grows with the logarithm of a group's size. Minima are combined
    before the shuffle, and the joins can split hot nodes.
    """
    up = saved(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links"
    )
    seen = None
    while True:
        # neighbours above each node: tie them to the smallest neighbour
        both = up.unionByName(up.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        over = both.filter("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        over = over.distinct()
        # neighbours below each node: tie them and the node to the smallest
        low = over.groupBy("node").agg(F.min("root").alias("least"))
        under = over.join(low, "node").filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        up = saved(under.unionByName(low.select("node", F.col("least").alias("root"))).distinct(), "links")
        now = up.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == seen:
            return up
        seen = now

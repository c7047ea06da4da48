"""Products that users with the same clicks clicked, as a product of sparse matrices.

With the matrix C of users and the products they clicked, CᵀC holds how many users
clicked two products both, and C(CᵀC) scores every product for every user. Neither
pairs of users nor pairs of products are ever rows of a table: products are cut into
blocks, and CᵀC travels as one array of counts per product and block. Tasks hold the
counts of two blocks and the scores of one group of users.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.actions import valid_id
from landfall.settings import maybe_broadcast, shared_dir

PRODUCTS = 1024  # products in a block, about
CLICKS = 1_000_000  # clicks that are counted in one task, about
USERS = 10_000  # users that are scored in one task, about

ROWS = "block int, slot int, other int, product int, counts array<long>"


def _part(column: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(max(1, parts))).cast("int")


def _by_user(part: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Each user of ``part`` with the slots of the user's products."""
    part = part.sort_values("user", kind="stable")
    user, slots = part["user"].to_numpy(), part["slot"].to_numpy()
    cuts = np.flatnonzero(user[1:] != user[:-1]) + 1
    return zip(user[np.concatenate([[0], cuts])].tolist() if len(user) else [], np.split(slots, cuts))


def common_users(clicks: DataFrame, groups: int, blocks: int, width: int) -> DataFrame:
    """For each product and block, how many users clicked it and each of the block's products.

    ``clicks`` has a row per user and product, with the product's block and slot.
    """
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    mine = ["user", "product", "slot", _part("user", groups).alias("part")]
    rows = clicks.select(*mine, "block", every.alias("other"), F.lit(True).alias("row"))
    columns = clicks.select(*mine, every.alias("block"), F.col("block").alias("other"), F.lit(False).alias("row"))

    def count(key: tuple, data: pd.DataFrame) -> pd.DataFrame:
        _, block, other = key
        own, others = data[data["row"]], dict(_by_user(data[~data["row"]]))
        both = np.zeros((width, width), np.int64)
        for user, slots in _by_user(own):
            if user in others:
                both[slots[:, None], others[user]] += 1
        product = own.drop_duplicates("slot")
        slot = product["slot"].to_numpy()
        counts = pd.Series(list(both[slot]), product.index, object)  # also without any product
        return pd.DataFrame({"block": block, "slot": slot, "other": other, "product": product["product"], "counts": counts})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in ROWS.split(", ")]
        last, total = None, None
        for batch in batches:
            done = []
            for *key, counts in batch.itertuples(index=False):
                if key == last:
                    total = total + counts
                    continue
                if last:
                    done.append([*last, total])
                last, total = key, counts
            if done:
                yield pd.DataFrame(done, columns=names)
        if last:
            yield pd.DataFrame([[*last, total]], columns=names)

    parts = rows.unionByName(columns).groupBy("part", "block", "other").applyInPandas(count, ROWS)
    return parts.repartition("block", "slot").sortWithinPartitions("block", "slot", "other").mapInPandas(add_up, ROWS)


def score_users(clicks: DataFrame, counts: DataFrame, groups: int, blocks: int, width: int, k: int) -> DataFrame:
    """The ``k`` best products of each block that a user has not clicked, by score."""
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    empty = F.array().cast("array<long>").alias("counts")
    part = _part("user", groups).alias("part")
    users = clicks.select(part, every(blocks).alias("other"), "block", F.lit(1).alias("kind"), "slot", "user", "product", empty)
    known = counts.select(every(groups).alias("part"), "other", "block", F.lit(0).alias("kind"), "slot", F.lit(0).alias("user"), "product", "counts")

    def best(scores: dict, clicked: dict, product: np.ndarray) -> pd.DataFrame:
        found = []
        for user, score in scores.items():
            score[np.concatenate(clicked.get(user, [np.empty(0, np.int64)]))] = 0
            some = np.flatnonzero(score)
            some = some[np.lexsort((product[some], -score[some]))[:k]]
            found.append((np.full(len(some), user), product[some], score[some]))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(("user_id", "product_id", "score"), columns)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unit, at, scores, clicked, product, matrix = None, None, {}, {}, None, None
        for batch in batches:
            for (part, other, block, kind), rows in batch.groupby(["part", "other", "block", "kind"]):
                if (part, other) != unit:
                    if unit:
                        yield best(scores, clicked, product)
                    unit, at, scores, clicked, product = (part, other), None, {}, {}, np.zeros(width, np.int64)
                if block != at:  # the counts of a block come before its clicks
                    at, matrix = block, np.zeros((width, width), np.int64)
                if kind == 0:
                    matrix[rows["slot"]] = np.stack(rows["counts"])
                    if block == other:
                        product[rows["slot"]] = rows["product"]
                    continue
                for user, slots in _by_user(rows):
                    scores[user] = scores.get(user, 0) + matrix[slots].sum(0)
                    if block == other:
                        clicked.setdefault(user, []).append(slots)
        if unit:
            yield best(scores, clicked, product)

    together = known.unionByName(users).repartition("part", "other").sortWithinPartitions("part", "other", "block", "kind")
    return together.mapInPandas(run, "user_id int, product_id int, score long")


def recommend_products(landed: DataFrame, k: int = 10) -> DataFrame:
    """Per user, the ``k`` products not yet clicked with the greatest scores: user_id, rank, product_id, score.

    A product's score is the sum, over the products that the user clicked, of the users
    who clicked both. Ties go to the smaller product_id; products without a common user
    are left out. Ids that are null or -1 do not count, nor does how often a product was clicked.
    """
    shared_dir(landed.sparkSession)
    clicks = landed.filter(valid_id(F.col("user_id")) & valid_id(F.col("click_product_id")))
    clicks = clicks.select(F.col("user_id").alias("user"), F.col("click_product_id").alias("product")).distinct().checkpoint()
    sizes = clicks.agg(F.count(F.lit(1)), F.count_distinct("user"), F.count_distinct("product")).first()
    n_clicks, n_users, n_products = sizes
    blocks = max(1, ceil(n_products / PRODUCTS))
    slot = F.row_number().over(Window.partitionBy("block").orderBy("product")) - 1
    products = clicks.select("product").distinct().withColumn("block", _part("product", blocks)).withColumn("slot", slot).checkpoint()
    width = (products.agg(F.max("slot")).first()[0] or 0) + 1
    placed = clicks.join(maybe_broadcast(products), "product")
    counts = common_users(placed, ceil(n_clicks / CLICKS), blocks, width).checkpoint()
    # groups of at least a tenth of that size keep all cores busy
    groups = max(1, ceil(n_users / USERS), min(landed.sparkSession.sparkContext.defaultParallelism, ceil(10 * n_users / USERS)))
    scored = score_users(placed, counts, groups, blocks, width, k)
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")).cast("int")
    return scored.withColumn("rank", rank).filter(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")


# --- reference SQL (DuckDB) over a view ``landed`` of landed rows -----------------------

RECOMMEND_PRODUCTS_SQL = """
WITH c AS (SELECT DISTINCT user_id AS u, click_product_id AS p FROM landed WHERE user_id <> -1 AND click_product_id <> -1),
pairs AS (SELECT a.p AS p, b.p AS q, count(*) AS n FROM c a JOIN c b ON a.u = b.u AND a.p <> b.p GROUP BY 1, 2),
scores AS (SELECT c.u, pairs.p, sum(n) AS score FROM c JOIN pairs ON c.p = q GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY score DESC, p) AS rank
           FROM scores s WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.u = s.u AND c.p = s.p))
SELECT u AS user_id, rank::INT AS rank, p AS product_id, score::BIGINT AS score FROM ranked WHERE rank <= 10
"""

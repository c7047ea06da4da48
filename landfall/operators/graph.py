"""Graph-shaped analytics: product co-clicks and PageRank over page jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.actions import valid_id
from landfall.operators.sessions import page_jump_edges
from landfall.settings import maybe_broadcast, shared_dir


def _pairs(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    return (
        a.join(b, keys)
        .filter(F.col("product_a") < F.col("product_b"))
        .select("product_a", "product_b")
    )


def co_click_pair_counts(landed: DataFrame, hot_products: int = 2_000, salts: int = 32) -> DataFrame:
    """(product_a, product_b, sessions): sessions that clicked both products, product_a < product_b.

    Pairs come from a self-join of the distinct (session, product) table on the
    session. Sessions with more than ``hot_products`` distinct products are
    joined with a salt: one side is split by a hash of the product, the other
    is copied once per salt, so the pairs of a hot session are produced by
    ``salts`` tasks instead of one. The pair counts are combined map-side.
    The distinct (session, product) table, far smaller than the rows it comes
    from, is checkpointed once and feeds the size check and both joins.
    """
    shared_dir(landed.sparkSession)
    clicked = (
        landed.filter(F.col("session_id").isNotNull() & valid_id(F.col("click_product_id")))
        .select("session_id", F.col("click_product_id").alias("product"))
        .distinct()
        .checkpoint(eager=True)
    )
    sizes = clicked.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.filter(F.col("n") > hot_products).select("session_id")
    hot_b = maybe_broadcast(hot)
    normal = clicked.join(hot_b, "session_id", "left_anti")
    heavy = clicked.join(hot_b, "session_id", "left_semi")

    a = normal.select("session_id", F.col("product").alias("product_a"))
    b = normal.select("session_id", F.col("product").alias("product_b"))
    pairs = _pairs(a, b, ["session_id"])

    ha = heavy.select(
        "session_id",
        F.col("product").alias("product_a"),
        F.pmod(F.hash("product"), F.lit(salts)).alias("salt"),
    )
    hb = heavy.select(
        "session_id",
        F.col("product").alias("product_b"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
    )
    pairs = pairs.unionByName(_pairs(ha, hb, ["session_id", "salt"]))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("sessions"))


def product_co_click_pairs(landed: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs clicked in the most sessions."""
    order = [F.col("sessions").desc(), F.col("product_a"), F.col("product_b")]
    top = co_click_pair_counts(landed).orderBy(*order).limit(k)
    return top.select(
        "product_a", "product_b", "sessions", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_rounds: int = 1_000, rounds_per_job: int = 5
) -> DataFrame:
    """PageRank (page_id, rank) of a weighted directed graph (src, dst, weight).

    Each node passes its rank to its successors in proportion to edge weight;
    nodes without outgoing edges spread theirs evenly over all nodes; the
    teleport is uniform. What is spread evenly only scales all ranks alike, so the
    rounds leave it out and the result is scaled to a sum of 1.

    A round is one join and one aggregation over the edges. Every few rounds the
    ranks are checkpointed and compared with those before; only the largest change
    reaches the driver. Raises an error if ranks still move by more than ``tol``
    after ``max_rounds``.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("src", "dst", "weight").checkpoint()
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    steps = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("share")).checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct().checkpoint()
    start = 1.0 / max(1, nodes.count())
    none = nodes.select("node", F.lit(0.0).alias("part"))
    ranks = nodes.select("node", F.lit(start).alias("rank"))
    for _ in range(0, max_rounds, rounds_per_job):
        new = ranks
        for _ in range(rounds_per_job):
            passed = new.join(steps, new["node"] == steps["src"]).select(
                F.col("dst").alias("node"), (F.col("rank") * F.col("share")).alias("part")
            )
            new = passed.union(none).groupBy("node").agg(((1 - damping) * start + damping * F.sum("part")).alias("rank"))
        new = new.checkpoint()
        moved = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new
        if (moved or 0.0) <= tol:
            total = ranks.agg(F.sum("rank")).first()[0]
            return ranks.select(F.col("node").cast("int").alias("page_id"), (F.col("rank") / F.lit(total)).alias("rank"))
    raise RuntimeError(f"ranks still move by {moved} after {max_rounds} rounds")


def page_transition_pagerank(landed: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of pages over the weighted graph of page-to-page jumps within sessions."""
    return pagerank(page_jump_edges(landed), damping=damping, tol=tol)


# Reference SQL (DuckDB) over a view ``landed`` of landed rows.
PRODUCT_CO_CLICK_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT session_id, click_product_id AS p FROM landed
           WHERE session_id IS NOT NULL AND click_product_id <> -1),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS sessions
          FROM s a JOIN s b ON a.session_id = b.session_id AND a.p < b.p GROUP BY 1, 2)
SELECT product_a, product_b, sessions, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY sessions DESC, product_a, product_b) AS rank FROM pairs
) WHERE rank <= 100
"""

"""Iterative graph algorithms as DataFrame loops.

Each round is a join plus an aggregation, written to the session's checkpoint
folder and read back, so a lost executor repeats one round at most and plans
never grow without bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.sources.storage import stored_copy

def _step(df: DataFrame) -> DataFrame:
    """Write one step of a loop and read it back.

    Files tell the planner their size.  A checkpoint would keep its estimate,
    which joins multiply from step to step until planning fills the driver.
    """
    return stored_copy(df, "graph-step")


def _follow_to_roots(parents: DataFrame) -> DataFrame:
    """Replace every parent by the last one on its chain (columns node, parent).

    Parents are always smaller than their nodes, so chains end; each pass
    doubles the distance covered.
    """
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = _step(parents.select("node", "parent").join(above, "parent", "left")
                        .select("node", F.coalesce("above", "parent").alias("parent"),
                                F.col("above").isNotNull().alias("moved")))
        parents = jumped
        if jumped.filter("moved").isEmpty():
            return parents.select("node", "parent")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node name in its component.

    ``edges`` has columns src, dst (undirected; each pair once is enough;
    self-loops keep a lonely node).  Returns node, component.

    Each round hooks every node onto its smallest neighbour if that is
    smaller than itself, follows the chains of hooks to their ends and merges
    the nodes that met, so long chains need a number of rounds that grows
    with the logarithm of their length.  The loop ends when no edge is left.
    Every step is read back from the checkpoint folder before it is joined,
    which lets adaptive execution split joins on very busy nodes.
    """
    known = edges.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    # both directions come from one row: edges that are worked out twice may differ
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    left = _step(known.select(F.explode(both).alias("edge")).select("edge.*").distinct())
    labels = _step(left.select(F.col("src").alias("node")).distinct()
                    .withColumn("label", F.col("node")))
    left = left.filter("src <> dst")
    while not left.isEmpty():
        hooks = (left.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("parent"))
                 .filter("parent < node"))
        roots = _follow_to_roots(_step(hooks))
        labels = _step(labels.join(roots.select(F.col("node").alias("label"), "parent"),
                                    "label", "left")
                        .select("node", F.coalesce("parent", "label").alias("label")))
        for end in ("src", "dst"):
            left = (left.join(roots.select(F.col("node").alias(end), "parent"), end, "left")
                    .withColumn(end, F.coalesce("parent", end)).drop("parent"))
        left = _step(left.filter("src <> dst").select("src", "dst").distinct())
    return labels.select("node", F.col("label").alias("component"))


CHECK_EVERY = 3


def basket_pagerank(baskets: DataFrame, damping: float = 0.85, tol: float = 1e-12,
                    max_rounds: int = 1000) -> DataFrame:
    """PageRank on the weighted co-purchase graph of ``baskets`` (columns
    basket, item; one row per distinct pair), without building item pairs.

    The weight of an item pair is the number of baskets holding both, so an
    item's out-weight is the sum over its baskets of (size − 1), and the mass
    an item receives is the sum over its baskets of the basket's total
    outgoing share minus its own share.  Each round costs two aggregations
    over the basket-item rows, however large a basket is.  Only baskets with
    at least two items take part.  Returns item, rank (ranks sum to 1).

    Power iteration alone shrinks the error by only ``damping`` per round.
    The graph has no directions, so all eigenvalues are real and within
    ±damping, and Chebyshev's semi-iteration (Golub and Varga 1961) needs half
    as many rounds: each step goes beyond the plain one, away from the ranks
    before the last, by a weight that follows from ``damping``.

    Ranks are joined by shuffles, so their number isn't bounded by what one
    process can hold.
    """
    # rounds shuffle numbers, which are shorter than names; stored at once, they stay the same
    number = F.monotonically_increasing_id()
    sizes = _step(baskets.groupBy("basket").agg(F.count(F.lit(1)).alias("size"))
                  .filter(F.col("size") >= 2).withColumn("b", number))
    sized = baskets.join(sizes, "basket")
    nodes = _step(sized.groupBy("item").agg(
        F.sum(F.col("size") - 1).cast("double").alias("out_weight"),
        F.count(F.lit(1)).alias("degree")).withColumn("i", number))
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("item", F.lit(0.0).alias("rank"))
    incidence = _step(sized.join(nodes.select("item", "i"), "item").select("b", "i"))
    ranks = nodes.select("i", "out_weight", "degree", F.lit(1.0 / n_nodes).alias("rank"), F.lit(0.0).alias("_old"))
    weight = 1.0
    for round_no in range(1, max_rounds + 1):
        # merge joins: broadcasts would send all ranks through the driver in each round
        share = ranks.select("i", (F.col("rank") / F.col("out_weight")).alias("share")).hint("merge")
        basket_share = incidence.join(share, "i").groupBy("b").agg(F.sum("share").alias("basket_share")).hint("merge")
        received = incidence.join(basket_share, "b").groupBy("i").agg(F.sum("basket_share").alias("received"))
        plain = F.lit((1 - damping) / n_nodes) + F.lit(damping) * (
            F.col("received") - F.col("degree") * F.col("rank") / F.col("out_weight"))
        # every node lies in a basket of two or more items, so it always
        # receives mass and the join with the previous ranks can be inner
        ranks = _step(received.join(ranks.hint("merge"), "i").select(
            "i", "out_weight", "degree", (F.lit(weight) * (plain - F.col("_old")) + F.col("_old")).alias("rank"),
            F.col("rank").alias("_old")))
        weight = 1 / (1 - damping ** 2 * weight / (2 if round_no == 1 else 4))
        if round_no % CHECK_EVERY == 0 and ranks.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0] < tol:
            return nodes.select("item", "i").join(ranks, "i").select("item", "rank")
    raise RuntimeError(f"ranks still changed by more than {tol} after {max_rounds} rounds")

"""Weighted PageRank by power iteration over DataFrames.

Edges and ranks stay distributed. The ranks, one row per node, are broadcast
into a step while there are few of them and meet the edges in a shuffle
beyond that. Dangling nodes (no out-weight) spread their rank evenly over all
nodes. Each step is checkpointed to the shared folder, which cuts the lineage;
only the sums that decide about dangling rank and convergence reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.operators.lookup import bounded_broadcast
from tripyard.session import ensure_checkpoint_dir

BROADCAST_NODES = 1_000_000


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 400) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst, weight)`` -> ``(node, rank)``.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) w(u,v) / W(u)
    + sum over dangling u of rank(u) / N). Edges touching unknown nodes are
    dropped. Stops when the ranks change by less than ``tol`` in all between
    two steps, or after ``max_iter`` steps.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    few = lambda frame: bounded_broadcast(frame, BROADCAST_NODES, known_rows=n)
    known = few(nodes)
    e = (
        edges.join(known.withColumnRenamed("node", "src"), "src", "left_semi")
        .join(known.withColumnRenamed("node", "dst"), "dst", "left_semi")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    out_weight = e.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = (
        e.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")).checkpoint()
    )

    def step(incoming: DataFrame) -> tuple[DataFrame, float, float]:
        """What flows into each node, its total, and how much of it is new; nodes nothing flows into get 0."""
        flow = nodes.join(incoming, "node", "left").select(
            "node", F.coalesce("flow", F.lit(0.0)).alias("flow"), F.coalesce("before", F.lit(0.0)).alias("before")
        )
        flow = flow.checkpoint()
        total, new = flow.agg(F.sum("flow"), F.sum(F.abs(F.col("flow") - F.col("before")))).first()
        return flow, total, new

    # Start from each node's share of the incoming weight: closer to the answer than equal ranks on a busy graph.
    weight = e.agg(F.sum("weight")).first()[0] or 1.0
    shares = e.groupBy(F.col("dst").alias("node")).agg((F.sum("weight") / weight).alias("flow"), F.lit(0.0).alias("before"))
    flow, total, _ = step(shares)
    for _ in range(max_iter):
        # Ranks sum to 1 and every node with out-edges passes all of its rank
        # on, so the rank held by dangling nodes is 1 minus what flowed.
        rank = F.lit((1.0 - damping) / n) + damping * (F.col("flow") + (1.0 - total) / n)
        ranks = flow.select("node", rank.alias("rank"), "flow")
        passed_on = (
            transitions.join(few(ranks.select(F.col("node").alias("src"), "rank")), "src")
            .select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("flow"), F.lit(0.0).alias("before"))
            .union(ranks.select("node", F.lit(0.0), "flow"))
            .groupBy("node")
            .agg(F.sum("flow").alias("flow"), F.sum("before").alias("before"))
        )
        before = total
        flow, total, new = step(passed_on)
        if damping * (new + abs(total - before)) < tol:
            break
    rank = F.lit((1.0 - damping) / n) + damping * (F.col("flow") + (1.0 - total) / n)
    return flow.select("node", rank.alias("rank"))

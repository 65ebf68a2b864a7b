"""Shortest paths between all pairs of nodes, by joining paths with paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import ensure_checkpoint_dir


def shortest_paths(edges: DataFrame) -> DataFrame:
    """``edges(src, dst, cost)`` -> the least cost of any path between two distinct nodes, in the same columns.

    Costs are positive integers, so sums don't depend on their order. Every
    step joins the paths known so far with each other, which doubles their
    length: a path of n edges is found after log2(n) steps. Pairs of paths
    that both stood before the last step are left out, as they were joined
    then. Pairs without a path don't appear. The result can hold a row for
    every pair of nodes, and a step reads one row per pair and node between.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    cores = edges.sparkSession.sparkContext.defaultParallelism
    paths = (
        edges.where("src != dst").groupBy("src", "dst").agg(F.min("cost").alias("cost")).withColumn("improved", F.lit(True))
    ).checkpoint()
    while not paths.where("improved").isEmpty():
        head = paths.select("src", F.col("dst").alias("via"), F.col("cost").alias("to_via"), F.col("improved").alias("new_head"))
        tail = paths.select(F.col("src").alias("via"), "dst", F.col("cost").alias("from_via"), "improved")
        # few rows meet in many pairs, so the tasks are counted by the cluster's cores, not by the rows' size
        joined = head.repartition(cores, "via").join(tail.repartition(cores, "via"), "via").where("(new_head OR improved) AND src != dst")
        found = joined.select("src", "dst", (F.col("to_via") + F.col("from_via")).alias("cost"), F.lit(None).alias("before"))
        paths = (
            paths.select("src", "dst", "cost", F.col("cost").alias("before"))
            .union(found)
            .groupBy("src", "dst")
            .agg(F.min("cost").alias("cost"), F.min("before").alias("before"))
            .select("src", "dst", "cost", (F.col("before").isNull() | (F.col("cost") < F.col("before"))).alias("improved"))
            .checkpoint()
        )
    return paths.drop("improved")

"""Connected components of a link table, computed by joins and aggregations."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.session import ensure_checkpoint_dir


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver's garbage collectors find the steps' frames
    gone, which in a long job of many small steps can be after the disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); root is the component's smallest node.

    Each pass points every neighbour of a node at the smallest node around it:
    first the larger neighbours, then the smaller ones. Paths halve, so the
    number of passes grows with the logarithm of the longest chain. No node's
    neighbourhood is gathered anywhere; each pass is written to the shared
    checkpoint folder. Self links keep a node without other links. An empty
    table gives an empty result.
    """
    ensure_checkpoint_dir(links.sparkSession)
    # every link points from the larger to the smaller node
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("low"))
        larger = (
            edges.select(F.col("b").alias("a"), F.col("a").alias("other"))
            .join(least, "a")
            .select(F.col("other").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b")))
            .distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        edges = (
            larger.join(lowest, "a")
            .select(F.greatest("b", "low").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
        release_shuffles(links.sparkSession)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = state

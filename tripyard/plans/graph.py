"""The zones as a graph: importance by trip flow, and travel times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.timekeys import seconds_between
from tripyard.operators.lookup import bounded_broadcast
from tripyard.operators.pagerank import pagerank
from tripyard.operators.shortest_paths import shortest_paths
from tripyard.plans.star import DROPOFF, PICKUP
from tripyard.session import ensure_checkpoint_dir
from tripyard.sources.tables import read_source_table


def zone_flow_rank(
    spark: SparkSession,
    tables_dir: str,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 400,
) -> DataFrame:
    """Stationary PageRank of the zones, edges weighted by trips.

    Nodes are the zone lookup's ids; an edge u->v carries the number of trip
    rows from u to v (u != v, both zones known). The trip table is reduced
    to at most one row per zone pair by a partial aggregation before any
    iteration starts.
    """
    nodes = read_source_table(spark, tables_dir, "taxi_zones").select(F.col("locationid").alias("node")).distinct()
    trips = read_source_table(spark, tables_dir, "trip_records")
    edges = (
        trips.where(F.col("pulocationid") != F.col("dolocationid"))
        .groupBy(F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    ranks = pagerank(nodes, edges, damping=damping, tol=tol, max_iter=max_iter)
    return ranks.select(F.col("node").cast("long").alias("locationid"), "rank")


HALF_MICROSECONDS = 120_000_000  # in a minute; the median of an even number of trips can end in half a microsecond


def zone_travel_times(spark: SparkSession, tables_dir: str, min_trips: int = 3) -> DataFrame:
    """Travel minutes between all pairs of zones that trips connect, directly or through other zones.

    ``direct_minutes`` is the median trip from one zone to the other, null
    for routes of fewer than ``min_trips`` trips, so that no faulty record
    makes a shortcut. ``minutes`` is the quickest chain of such routes. Trips
    are reduced to one row per route before any chain is built.
    """
    ensure_checkpoint_dir(spark)
    zones = bounded_broadcast(read_source_table(spark, tables_dir, "taxi_zones").select("locationid").distinct())
    trips = read_source_table(spark, tables_dir, "trip_records")
    microseconds = F.round(seconds_between(PICKUP, DROPOFF) * 1_000_000)
    routes = (
        trips.where((F.col("pulocationid") != F.col("dolocationid")) & (F.col(DROPOFF) > F.col(PICKUP)))
        .groupBy(F.col("pulocationid").alias("src"), F.col("dolocationid").alias("dst"))
        .agg(F.count("*").alias("trips"), (2 * F.percentile(microseconds, F.lit(0.5))).cast("long").alias("cost"))
        .where(F.col("trips") >= min_trips)
        .join(zones.withColumnRenamed("locationid", "src"), "src", "left_semi")
        .join(zones.withColumnRenamed("locationid", "dst"), "dst", "left_semi")
        .select("src", "dst", "cost")
        .checkpoint()
    )
    return (
        shortest_paths(routes)
        .join(routes.withColumnRenamed("cost", "direct"), ["src", "dst"], "left")
        .select(
            F.col("src").alias("from_locationid"),
            F.col("dst").alias("to_locationid"),
            (F.col("direct") / HALF_MICROSECONDS).alias("direct_minutes"),
            (F.col("cost") / HALF_MICROSECONDS).alias("minutes"),
        )
    )

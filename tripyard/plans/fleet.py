"""How the fleet is used: trips under way at once, and rides that could share a car."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.plans.quality import RECORD_COLUMNS
from tripyard.plans.star import DROPOFF, PICKUP
from tripyard.sources.tables import read_source_table


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date, the greatest number of trips under way at one instant, and the first instant it is reached.

    A trip counts from its pickup until just before its drop-off, on every
    date it spans. Starts and ends are summed by instant before anything is
    sorted. Running sums are then taken within each hour, on top of what is
    carried over from the hours and dates before, so no date is sorted in one
    task.
    """
    trips = read_source_table(spark, tables_dir, "trip_records").select(PICKUP, DROPOFF)
    under_way = F.col(DROPOFF) > F.col(PICKUP)
    midnight = F.date_trunc("day", PICKUP).cast("timestamp_ntz")
    change = lambda at, by, listed: F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(listed).alias("listed"))
    changes = F.when(
        under_way, F.array(change(F.col(PICKUP), 1, 0), change(F.col(DROPOFF), -1, 0), change(midnight, 0, 1))
    ).otherwise(F.array(change(midnight, 0, 1)))
    instants = (
        trips.where(F.col(PICKUP).isNotNull())
        .select(F.inline(changes))
        .groupBy("at")
        .agg(F.sum("change").alias("change"), F.max("listed").alias("listed"))
        .select("*", F.to_date("at").alias("day"), F.hour("at").alias("hour"))
    )
    hours = instants.groupBy("day", "hour").agg(F.sum("change").alias("in_hour"))
    dates = hours.groupBy("day").agg(F.sum("in_hour").alias("in_day"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # one row per date and per hour of a date
    carried_in = dates.select("day", F.coalesce(F.sum("in_day").over(before(Window.orderBy("day"))), F.lit(0)).alias("at_midnight"))
    from_hours = F.coalesce(F.sum("in_hour").over(before(Window.partitionBy("day").orderBy("hour"))), F.lit(0))
    carried = hours.select("day", "hour", from_hours.alias("since_midnight")).join(carried_in, "day")
    running = F.sum("change").over(Window.partitionBy("day", "hour").orderBy("at"))
    counted = instants.select("*", running.alias("in_hour")).join(carried, ["day", "hour"])
    trips_now = F.col("at_midnight") + F.col("since_midnight") + F.col("in_hour")
    return (
        counted.select("day", "at", "listed", trips_now.alias("trips"))
        .groupBy(F.col("day").alias("pickup_date"))
        .agg(
            F.max("trips").alias("peak_trips"),
            F.min_by("at", F.struct(-F.col("trips"), F.col("at"))).alias("peak_at"),
            F.max("listed").alias("listed"),
        )
        .where("listed = 1")
        .drop("listed")
    )


PEAK_TRIPS_UNDER_WAY_SQL = """
WITH t AS (SELECT tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trip_records),
c AS (SELECT a AS moment, 1 AS n FROM t WHERE b > a UNION ALL SELECT b, -1 FROM t WHERE b > a
      UNION ALL SELECT DISTINCT date_trunc('day', a)::TIMESTAMP, 0 FROM t),
s AS (SELECT moment, sum(sum(n)) OVER (ORDER BY moment) AS trips FROM c GROUP BY moment)
SELECT moment::DATE AS pickup_date, max(trips)::BIGINT AS peak_trips, arg_min(moment, (-trips, moment)) AS peak_at
FROM s WHERE moment::DATE IN (SELECT a::DATE FROM t) GROUP BY 1
"""


def pooled_trips(spark: SparkSession, tables_dir: str, max_wait: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Per route, how many pairs of rides could have shared a car: same two zones, pickups at most ``max_wait`` apart.

    Rides are the distinct trip records without refunds. Each shares with at
    most one other. Along a route, a wait longer than ``max_wait`` ends a run
    of rides; pairing neighbours in a run of n rides gives n // 2 pairs, the
    most there can be. Runs are found within each date of a route and then
    joined across midnight, so a busy route is no single task: what is left
    per route are its runs, whose number time bounds.
    """
    route = ["pulocationid", "dolocationid"]
    rides = read_source_table(spark, tables_dir, "trip_records").select(*RECORD_COLUMNS).distinct()
    pickups = (
        rides.where(F.coalesce(F.col("total_amount") >= 0, F.lit(True)))
        .groupBy(*route, F.col(PICKUP).alias("first"))
        .agg(F.count("*").alias("rides"))
        .select("*", F.col("first").alias("last"), F.to_date("first").alias("day"))
    )

    def runs(parts: DataFrame, within: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*within).orderBy("first")
        goes_on = F.coalesce(F.col("first") - F.lag("last").over(in_order) <= F.lit(max_wait), F.lit(False))
        numbered = parts.select("*", goes_on.alias("goes_on")).select("*", F.count_if(~F.col("goes_on")).over(in_order).alias("run"))
        return numbered.groupBy(*within, "run").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rides").alias("rides")
        )

    pairs = F.when(F.col("first").isNotNull(), F.floor(F.col("rides") / 2)).otherwise(0)  # rides without a pickup time can't share
    return (
        runs(runs(pickups, [*route, "day"]).drop("run"), route)
        .groupBy(*route)
        .agg(F.sum("rides").alias("rides"), F.sum(pairs).alias("shared_pairs"))
        .select("*", (F.col("shared_pairs") / F.col("rides")).alias("saved_share"))
    )


POOLED_TRIPS_SQL = f"""
WITH r AS (SELECT DISTINCT {", ".join(RECORD_COLUMNS)} FROM trip_records),
w AS (SELECT pulocationid AS p, dolocationid AS d, {PICKUP} AS t,
             lag({PICKUP}) OVER (PARTITION BY pulocationid, dolocationid ORDER BY {PICKUP}) AS before
      FROM r WHERE total_amount IS NULL OR total_amount >= 0),
g AS (SELECT p, d, sum(CASE WHEN t - before <= INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
             OVER (PARTITION BY p, d ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM w),
n AS (SELECT p, d, run, count(*) AS rides FROM g GROUP BY ALL)
SELECT p AS pulocationid, d AS dolocationid, sum(rides)::BIGINT AS rides, sum(rides // 2)::BIGINT AS shared_pairs,
       sum(rides // 2) / sum(rides) AS saved_share
FROM n GROUP BY ALL
"""

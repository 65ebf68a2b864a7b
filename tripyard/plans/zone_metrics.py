"""Trip metrics that resolve zones, routes and duration distributions.

Zone attributes come from the zone lookup by location id, values as stored;
a zone missing there gives nulls. The lookup is broadcast after a size
check (see :mod:`tripyard.operators.lookup`), so the trip side is never
shuffled by zone and a hot pickup zone causes no skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.timekeys import seconds_between
from tripyard.operators.lookup import bounded_broadcast, lookup_join, zone_lookup
from tripyard.operators.ranking import rank_desc_bounded
from tripyard.sources.tables import read_source_table

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _trips(spark, tables_dir) -> DataFrame:
    return read_source_table(spark, tables_dir, "trip_records")


def _zones(spark, tables_dir) -> DataFrame:
    return read_source_table(spark, tables_dir, "taxi_zones")


def duration_minutes() -> F.Column:
    """Drop-off minus pickup in minutes, computed without any time zone."""
    return seconds_between(PICKUP, DROPOFF) / F.lit(60.0)


def with_pickup_zone(spark, tables_dir, trips: DataFrame, prefix: str = "pickup_") -> DataFrame:
    return lookup_join(trips, zone_lookup(_zones(spark, tables_dir), prefix, "_pu_key"), "pulocationid", "_pu_key")


def with_dropoff_zone(spark, tables_dir, trips: DataFrame, prefix: str = "dropoff_") -> DataFrame:
    return lookup_join(trips, zone_lookup(_zones(spark, tables_dir), prefix, "_do_key"), "dolocationid", "_do_key")


def airport_trips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date: trips touching an airport zone and trips billed at
    the JFK (2) and Newark (3) rate codes."""
    airports = bounded_broadcast(
        _zones(spark, tables_dir)
        .where(F.col("service_zone") == "Airports")
        .select(F.col("locationid").alias("_airport"))
    )
    trips = _trips(spark, tables_dir)
    pu = airports.select(F.col("_airport").alias("_pu_air"))
    do = airports.select(F.col("_airport").alias("_do_air"))
    flagged = trips.join(pu, trips["pulocationid"] == pu["_pu_air"], "left").join(
        do, trips["dolocationid"] == do["_do_air"], "left"
    )
    touches = F.col("_pu_air").isNotNull() | F.col("_do_air").isNotNull()
    return flagged.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(touches).alias("airport_zone_trips"),
        F.count_if(F.col("ratecodeid") == 2).alias("jfk_rate_trips"),
        F.count_if(F.col("ratecodeid") == 3).alias("newark_rate_trips"),
        F.coalesce(F.sum(F.when(touches, F.col("total_amount"))), F.lit(0.0)).alias("airport_revenue"),
    )


AIRPORT_TRIPS_DAILY_SQL = """
WITH a AS (SELECT locationid FROM taxi_zones WHERE service_zone = 'Airports'),
t AS (SELECT *, (pulocationid IN (SELECT locationid FROM a) OR dolocationid IN (SELECT locationid FROM a)) AS air
      FROM trip_records)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE air) AS airport_zone_trips,
       count(*) FILTER (WHERE ratecodeid = 2) AS jfk_rate_trips,
       count(*) FILTER (WHERE ratecodeid = 3) AS newark_rate_trips,
       coalesce(sum(total_amount) FILTER (WHERE air), 0) AS airport_revenue
FROM t GROUP BY 1
"""


def borough_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance between pickup and drop-off boroughs."""
    trips = _trips(spark, tables_dir).select("pulocationid", "dolocationid", "total_amount", "trip_distance")
    z = with_dropoff_zone(spark, tables_dir, with_pickup_zone(spark, tables_dir, trips))
    return z.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
    )


BOROUGH_FLOW_MATRIX_SQL = """
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trips,
       sum(t.total_amount) AS revenue, avg(t.trip_distance) AS avg_distance
FROM trip_records t LEFT JOIN taxi_zones p ON t.pulocationid = p.locationid
LEFT JOIN taxi_zones d ON t.dolocationid = d.locationid
GROUP BY 1, 2
"""


def daily_borough_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean fare per pickup date and pickup borough."""
    trips = _trips(spark, tables_dir).select(PICKUP, "pulocationid", "total_amount", "fare_amount")
    z = with_pickup_zone(spark, tables_dir, trips, prefix="")
    return z.groupBy(F.to_date(PICKUP).alias("pickup_date"), "borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
    )


DAILY_BOROUGH_REVENUE_SQL = """
SELECT CAST(t.tpep_pickup_datetime AS DATE) AS pickup_date, z.borough, count(*) AS trips,
       sum(t.total_amount) AS revenue, avg(t.fare_amount) AS avg_fare
FROM trip_records t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid
GROUP BY 1, 2
"""


def tip_rate_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip as a share of fare for card-paid trips with a positive fare."""
    trips = (
        _trips(spark, tables_dir)
        .where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
        .select("pulocationid", "tip_amount", "fare_amount")
    )
    z = with_pickup_zone(spark, tables_dir, trips, prefix="")
    return z.groupBy("borough").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_ratio"),
    )


TIP_RATE_BY_BOROUGH_SQL = """
SELECT z.borough, count(*) AS card_trips, count(*) FILTER (WHERE t.tip_amount > 0) AS tipped_trips,
       sum(t.tip_amount) / sum(t.fare_amount) AS tip_ratio
FROM trip_records t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid
WHERE t.payment_type = 1 AND t.fare_amount > 0
GROUP BY 1
"""


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone, per borough and in total, in one
    grouping-sets aggregation (one scan, one shuffle)."""
    trips = _trips(spark, tables_dir).select("pulocationid", "total_amount")
    z = with_pickup_zone(spark, tables_dir, trips, prefix="")
    agg = z.groupingSets(
        [["borough", "pulocationid", "zone"], ["borough"], []],
        "borough",
        "pulocationid",
        "zone",
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "zone").when(F.col("_gid") == 3, "borough").otherwise("all")
    return agg.select(
        level.alias("level"),
        "borough",
        F.col("pulocationid").alias("locationid"),
        "zone",
        "trips",
        "revenue",
    )


REVENUE_ROLLUP_SQL = """
SELECT CASE GROUPING(z.borough, t.pulocationid, z.zone) WHEN 0 THEN 'zone' WHEN 3 THEN 'borough' ELSE 'all' END AS level,
       z.borough, t.pulocationid AS locationid, z.zone, count(*) AS trips, sum(t.total_amount) AS revenue
FROM trip_records t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid
GROUP BY GROUPING SETS ((z.borough, t.pulocationid, z.zone), (z.borough), ())
"""


def zone_monthly_rank(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """Top pickup zones by revenue within each borough and calendar month,
    ties sharing a rank. Ranking runs over the (month, borough, zone)
    aggregate, at most one row per zone per month."""
    trips = _trips(spark, tables_dir).select(PICKUP, "pulocationid", "total_amount")
    z = with_pickup_zone(spark, tables_dir, trips, prefix="")
    per_zone = z.groupBy(
        F.trunc(F.to_date(PICKUP), "month").alias("month"), "borough", "pulocationid"
    ).agg(F.sum("total_amount").alias("revenue"))
    w = Window.partitionBy("month", "borough").orderBy(F.col("revenue").desc())
    return per_zone.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


ZONE_MONTHLY_RANK_SQL = """
WITH r AS (
  SELECT CAST(date_trunc('month', t.tpep_pickup_datetime) AS DATE) AS month, z.borough, t.pulocationid,
         sum(t.total_amount) AS revenue
  FROM trip_records t LEFT JOIN taxi_zones z ON t.pulocationid = z.locationid GROUP BY 1, 2, 3)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY month, borough ORDER BY revenue DESC) AS INTEGER) AS rank FROM r)
WHERE rank <= 5
"""


def top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k busiest ordered zone pairs, ties at the cut kept."""
    routes = (
        _trips(spark, tables_dir)
        .groupBy("pulocationid", "dolocationid")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return rank_desc_bounded(routes, "trips", k).select("pulocationid", "dolocationid", "trips", "rank")


TOP_ROUTES_SQL = """
WITH r AS (SELECT pulocationid, dolocationid, count(*) AS trips FROM trip_records GROUP BY 1, 2)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank FROM r) WHERE rank <= 20
"""


def route_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ordered route: trips and exact medians of distance, duration and fare.

    Spark's exact ``percentile`` keeps a value-to-count map per group and
    merges partial maps from every task, so a route holding a large share
    of all trips costs memory for its distinct values (cents, hundredths of
    a mile, seconds), never for its rows; one aggregation serves all three
    medians.
    """
    trips = (
        _trips(spark, tables_dir)
        .where(F.col(DROPOFF) > F.col(PICKUP))
        .select(
            "pulocationid",
            "dolocationid",
            "trip_distance",
            "fare_amount",
            duration_minutes().alias("minutes"),
        )
    )
    return trips.groupBy("pulocationid", "dolocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile("trip_distance", 0.5).alias("median_distance"),
        F.percentile("minutes", 0.5).alias("median_minutes"),
        F.percentile("fare_amount", 0.5).alias("median_fare"),
    )


ROUTE_STATS_SQL = """
SELECT pulocationid, dolocationid, count(*) AS trips,
       quantile_cont(trip_distance, 0.5) AS median_distance,
       quantile_cont(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0, 0.5) AS median_minutes,
       quantile_cont(fare_amount, 0.5) AS median_fare
FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY 1, 2
"""


def trip_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of trip minutes per pickup hour."""
    trips = (
        _trips(spark, tables_dir)
        .where(F.col(DROPOFF) > F.col(PICKUP))
        .select(F.hour(PICKUP).cast("int").alias("pickup_hour"), duration_minutes().alias("minutes"))
    )
    # one exact percentile over both fractions keeps a single value map per hour
    return (
        trips.groupBy("pickup_hour")
        .agg(F.count(F.lit(1)).alias("trips"), F.percentile("minutes", [0.5, 0.9]).alias("_p"))
        .select("pickup_hour", "trips", F.col("_p")[0].alias("median_minutes"), F.col("_p")[1].alias("p90_minutes"))
    )


TRIP_DURATION_PERCENTILES_SQL = """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trips,
       quantile_cont(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0, 0.5) AS median_minutes,
       quantile_cont(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0, 0.9) AS p90_minutes
FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY 1
"""


def zone_net_flow_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date and zone: pickups, drop-offs and the net flow
    (pickups minus drop-offs), for rebalancing the fleet between zones.

    Every trip row counts on its pickup date, once for its pickup zone and
    once for its drop-off zone; one pass over the trips with a partial
    aggregation per (date, zone).
    """
    trips = _trips(spark, tables_dir)
    roles = trips.select(
        F.to_date(PICKUP).alias("pickup_date"),
        F.explode(
            F.array(
                F.struct(F.col("pulocationid").alias("locationid"), F.lit(1).alias("_pu"), F.lit(0).alias("_do")),
                F.struct(F.col("dolocationid").alias("locationid"), F.lit(0).alias("_pu"), F.lit(1).alias("_do")),
            )
        ).alias("r"),
    ).select("pickup_date", "r.*")
    return (
        roles.groupBy("pickup_date", "locationid")
        .agg(F.sum("_pu").cast("long").alias("pickups"), F.sum("_do").cast("long").alias("dropoffs"))
        .withColumn("net_flow", F.col("pickups") - F.col("dropoffs"))
    )


ZONE_NET_FLOW_DAILY_SQL = """
WITH r AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, pulocationid AS locationid, 1 AS pu, 0 AS dof FROM trip_records
  UNION ALL
  SELECT CAST(tpep_pickup_datetime AS DATE), dolocationid, 0, 1 FROM trip_records)
SELECT pickup_date, locationid, sum(pu)::BIGINT AS pickups, sum(dof)::BIGINT AS dropoffs,
       (sum(pu) - sum(dof))::BIGINT AS net_flow
FROM r GROUP BY 1, 2
"""

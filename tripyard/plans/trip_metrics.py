"""Trip metrics over the raw trip records.

Every trip row counts, repeated rows included; dates are the calendar date of
the zone-less pickup timestamp. All of these are single-pass aggregations
with map-side partial aggregation, so a hot zone or date costs one partial
row per task, never a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.codes import payment_label
from tripyard.functions.timekeys import iso_weekday, truncate_ntz
from tripyard.sources.tables import read_source_table

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source_table(spark, tables_dir, "trip_records")


def pickup_date() -> F.Column:
    return F.to_date(F.col(PICKUP))


def daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per pickup date, outlying dates included."""
    return (
        _trips(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("fare_amount").alias("avg_fare"),
            F.count_if(F.col("total_amount") < 0).alias("refund_trips"),
        )
    )


DAILY_KPIS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       sum(total_amount) AS revenue, avg(trip_distance) AS avg_distance,
       avg(fare_amount) AS avg_fare, count(*) FILTER (WHERE total_amount < 0) AS refund_trips
FROM trip_records GROUP BY 1
"""


def passenger_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance per recorded passenger count."""
    return (
        _trips(spark, tables_dir)
        .groupBy("passenger_count")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg("trip_distance").alias("avg_distance"),
        )
    )


PASSENGER_MIX_SQL = """
SELECT passenger_count, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM trip_records GROUP BY 1
"""


def payment_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each payment type among the trips of every pickup date."""
    per_type = (
        _trips(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"), "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day = Window.partitionBy("pickup_date")
    return per_type.select(
        "pickup_date",
        "payment_type",
        payment_label("payment_type").alias("payment_label"),
        "trips",
        (F.col("trips") / F.sum("trips").over(day)).alias("share"),
    )


PAYMENT_MIX_DAILY_SQL = """
WITH t AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, payment_type, count(*) AS trips
  FROM trip_records GROUP BY 1, 2)
SELECT pickup_date, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
         WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_label,
       trips, trips / sum(trips) OVER (PARTITION BY pickup_date) AS share
FROM t
"""


def refunds_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rows (negative total) and refunded amount per folder day and vendor."""
    return (
        _trips(spark, tables_dir)
        .where(F.col("total_amount") < 0)
        .groupBy("source_day", "vendorid")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            (-F.sum("total_amount")).alias("refunded"),
        )
    )


REFUNDS_DAILY_SQL = """
SELECT source_day, vendorid, count(*) AS refunds, -sum(total_amount) AS refunded
FROM trip_records WHERE total_amount < 0 GROUP BY 1, 2
"""


def overnight_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date, trips that end on a later calendar date."""
    return (
        _trips(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.to_date(F.col(DROPOFF)) > pickup_date()).alias("overnight"),
        )
        .withColumn("share", F.col("overnight") / F.col("trips"))
    )


OVERNIGHT_TRIPS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE CAST(tpep_dropoff_datetime AS DATE) > CAST(tpep_pickup_datetime AS DATE)) AS overnight,
       overnight / trips AS share
FROM trip_records GROUP BY 1
"""


def vendor_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's trips, revenue and share of the date's trips."""
    per_vendor = (
        _trips(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"), "vendorid")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    day = Window.partitionBy("pickup_date")
    return per_vendor.withColumn("trip_share", F.col("trips") / F.sum("trips").over(day))


VENDOR_DAILY_SHARE_SQL = """
WITH t AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, vendorid, count(*) AS trips,
         sum(total_amount) AS revenue
  FROM trip_records GROUP BY 1, 2)
SELECT *, trips / sum(trips) OVER (PARTITION BY pickup_date) AS trip_share FROM t
"""


def week_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean total by ISO weekday (1 Monday) and pickup hour."""
    return (
        _trips(spark, tables_dir)
        .groupBy(
            iso_weekday(pickup_date()).alias("weekday"),
            F.hour(PICKUP).cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total"))
    )


WEEK_HOUR_HEATMAP_SQL = """
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips, avg(total_amount) AS avg_total
FROM trip_records GROUP BY 1, 2
"""


def weekly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and distinct pickup dates by calendar year and ISO week,
    the week convention of the time dimension."""
    return (
        _trips(spark, tables_dir)
        .groupBy(
            F.year(PICKUP).cast("int").alias("year"),
            F.weekofyear(PICKUP).cast("int").alias("weekofyear"),
        )
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.count_distinct(pickup_date()).alias("days"),
        )
    )


WEEKLY_TRIP_SUMMARY_SQL = """
SELECT CAST(year(tpep_pickup_datetime) AS INTEGER) AS year,
       CAST(weekofyear(tpep_pickup_datetime) AS INTEGER) AS weekofyear,
       count(*) AS trips, sum(total_amount) AS revenue,
       count(DISTINCT CAST(tpep_pickup_datetime AS DATE)) AS days
FROM trip_records GROUP BY 1, 2
"""


def zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups, mean fare and passengers per pickup zone and clock hour."""
    return (
        _trips(spark, tables_dir)
        .groupBy("pulocationid", truncate_ntz(PICKUP, "hour").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("pickups"),
            F.avg("fare_amount").alias("avg_fare"),
            F.sum("passenger_count").alias("passengers"),
        )
    )


ZONE_HOURLY_DEMAND_SQL = """
SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS pickups,
       avg(fare_amount) AS avg_fare, sum(passenger_count) AS passengers
FROM trip_records GROUP BY 1, 2
"""


def running_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue and its month-to-date running total.

    The running sum runs over the per-date aggregate (at most 31 rows per
    month partition), not over trip rows.
    """
    daily = (
        _trips(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    month = (
        Window.partitionBy(F.trunc("pickup_date", "month"))
        .orderBy("pickup_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("revenue").over(month))


RUNNING_MONTHLY_REVENUE_SQL = """
WITH d AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, sum(total_amount) AS revenue
           FROM trip_records GROUP BY 1)
SELECT pickup_date, revenue,
       sum(revenue) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date
FROM d
"""


def late_trip_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed folder day: rows picked up before or after it, the longest
    delay, and the number of files."""
    trips = _trips(spark, tables_dir)
    pdate = pickup_date()
    late = pdate < F.col("source_day")
    return trips.groupBy("source_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(pdate > F.col("source_day")).alias("early_rows"),
        F.max(F.when(late, F.datediff(F.col("source_day"), pdate))).cast("int").alias("max_delay_days"),
        F.count_distinct("source_file").alias("files"),
    )


LATE_TRIP_ARRIVALS_SQL = """
SELECT source_day, count(*) AS rows,
       count(*) FILTER (WHERE CAST(tpep_pickup_datetime AS DATE) < source_day) AS late_rows,
       count(*) FILTER (WHERE CAST(tpep_pickup_datetime AS DATE) > source_day) AS early_rows,
       CAST(max(CASE WHEN CAST(tpep_pickup_datetime AS DATE) < source_day
                THEN date_diff('day', CAST(tpep_pickup_datetime AS DATE), source_day) END) AS INTEGER) AS max_delay_days,
       count(DISTINCT source_file) AS files
FROM trip_records GROUP BY 1
"""


def busiest_pickup_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pickup date, the minute(s) with the most pickups, ties kept."""
    per_minute = (
        _trips(spark, tables_dir)
        .select(truncate_ntz(PICKUP, "minute").alias("minute_start"))
        .groupBy("minute_start")
        .agg(F.count(F.lit(1)).alias("pickups"))
        .withColumn("pickup_date", F.to_date("minute_start"))
    )
    best = per_minute.groupBy("pickup_date").agg(F.max("pickups").alias("pickups"))
    return per_minute.join(best, ["pickup_date", "pickups"], "inner").select(
        "pickup_date", "minute_start", "pickups"
    )


BUSIEST_PICKUP_MINUTE_SQL = """
WITH m AS (SELECT date_trunc('minute', tpep_pickup_datetime) AS minute_start, count(*) AS pickups
           FROM trip_records GROUP BY 1)
SELECT CAST(minute_start AS DATE) AS pickup_date, minute_start, pickups FROM m
QUALIFY pickups = max(pickups) OVER (PARTITION BY CAST(minute_start AS DATE))
"""


def zone_demand_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone and hour against the same zone's previous hour.

    The hourly counts are aggregated first; the previous hour is found by an
    equi-join on (zone, hour - 1), which spreads a busy zone's hours over all
    shuffle partitions instead of one window partition.
    """
    hourly = (
        _trips(spark, tables_dir)
        .groupBy("pulocationid", truncate_ntz(PICKUP, "hour").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("pickups"))
    )
    prev = hourly.select(
        F.col("pulocationid").alias("_zone"),
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("_next_hour"),
        F.col("pickups").alias("prev_pickups"),
    )
    joined = hourly.join(
        prev,
        (hourly["pulocationid"] == prev["_zone"]) & (hourly["hour_start"] == prev["_next_hour"]),
        "left",
    )
    return joined.select(
        "pulocationid",
        "hour_start",
        "pickups",
        F.coalesce("prev_pickups", F.lit(0)).cast("long").alias("prev_pickups"),
        (F.col("pickups") - F.coalesce("prev_pickups", F.lit(0))).cast("long").alias("change"),
    )


ZONE_DEMAND_CHANGE_SQL = """
WITH h AS (SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, count(*) AS pickups
           FROM trip_records GROUP BY 1, 2)
SELECT a.pulocationid, a.hour_start, a.pickups, coalesce(b.pickups, 0) AS prev_pickups,
       a.pickups - coalesce(b.pickups, 0) AS change
FROM h a LEFT JOIN h b ON a.pulocationid = b.pulocationid AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
"""


def approx_distinct_routes_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct routes per date.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well inside 5% of the exact count while each partial aggregate
    stays a fixed-size register array.
    """
    return (
        _trips(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct(F.struct("pulocationid", "dolocationid"), rsd)
            .cast("double")
            .alias("distinct_routes"),
        )
    )


# Exact value the estimate approximates; the tests accept 5% either way.
EXACT_DISTINCT_ROUTES_DAILY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       CAST(count(DISTINCT (pulocationid, dolocationid)) AS DOUBLE) AS distinct_routes
FROM trip_records GROUP BY 1
"""


def approx_fare_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of fare per stored rate code, one pass.

    ``percentile_approx`` keeps a bounded quantile summary per group; with
    ``accuracy`` 10000 the rank error is at most n/10000.
    """
    return (
        _trips(spark, tables_dir)
        .groupBy("ratecodeid")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        )
        .select(
            "ratecodeid",
            "trips",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def demand_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3) -> DataFrame:
    """Zone hours whose pickups are far from usual for the zone, weekday and hour.

    Usual is the median over all landed dates of that weekday, hours without
    pickups counting as 0. An hour is listed if it is off by more than
    ``threshold`` times the median deviation, or times 1 where that is less.
    Trips are counted per zone and hour first; the medians then run over one
    row per week.
    """
    trips = _trips(spark, tables_dir)
    first, last = trips.agg(F.min("source_day"), F.max("source_day")).first()
    counts = trips.groupBy("pulocationid", truncate_ntz(PICKUP, "hour").alias("hour_start")).agg(F.count("*").alias("counted"))
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    hours = (
        trips.select("pulocationid").where("pulocationid IS NOT NULL").distinct()
        .select("pulocationid", F.explode(dates).alias("date"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
        .withColumn("hour_start", F.col("date").cast("timestamp_ntz") + F.make_dt_interval(hours="hour"))
    )
    alike = Window.partitionBy("pulocationid", iso_weekday("date"), "hour")
    pickups = F.coalesce("counted", F.lit(0)).alias("pickups")
    off_by = F.abs(F.col("pickups") - F.col("expected"))
    return (
        hours.join(counts, ["pulocationid", "hour_start"], "left")
        .select("pulocationid", "date", "hour", "hour_start", pickups)
        .withColumn("expected", F.median("pickups").over(alike))
        .withColumn("spread", F.median(off_by).over(alike))
        .where(off_by > threshold * F.greatest("spread", F.lit(1.0)))
        .select("pulocationid", "hour_start", "pickups", "expected", "spread")
    )


DEMAND_ANOMALIES_SQL = """
WITH h AS (SELECT unnest(generate_series(min(source_day)::TIMESTAMP, max(source_day) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS h
           FROM trip_records),
c AS (SELECT pulocationid AS z, date_trunc('hour', tpep_pickup_datetime) AS h, count(*) AS n FROM trip_records GROUP BY ALL),
p AS (SELECT z.z, h.h, coalesce(c.n, 0) AS n FROM (SELECT DISTINCT z FROM c) z CROSS JOIN h LEFT JOIN c ON c.z = z.z AND c.h = h.h),
e AS (SELECT *, median(n) OVER (PARTITION BY z, isodow(h), hour(h)) AS e FROM p),
s AS (SELECT *, median(abs(n - e)) OVER (PARTITION BY z, isodow(h), hour(h)) AS s FROM e)
SELECT z AS pulocationid, h AS hour_start, n AS pickups, e AS expected, s AS spread FROM s WHERE abs(n - e) > 3 * greatest(s, 1)
"""

"""Data-quality checks over trips, zones and books."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.codes import cast_code
from tripyard.functions.timekeys import seconds_between, truncate_ntz, validate_window
from tripyard.operators.lookup import bounded_broadcast
from tripyard.session import new_run_dir, setting
from tripyard.sources.tables import read_source_table

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Columns that identify a trip record; source_day and source_file only say
# where a copy arrived.
RECORD_COLUMNS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
]


def _trips(spark, tables_dir) -> DataFrame:
    return read_source_table(spark, tables_dir, "trip_records")


def _zone_ids(spark, tables_dir, alias: str) -> DataFrame:
    ids = read_source_table(spark, tables_dir, "taxi_zones").select(F.col("locationid").alias(alias)).distinct()
    return bounded_broadcast(ids)


# Files ranked within a day stay below this, so day * FILE_SLOTS + rank
# orders (day, file) pairs as one long.
FILE_SLOTS = 2**32


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct trip record, with the folder it first arrived in
    (earliest source_day, then smallest source_file) and its copy count.

    Grouping keys treat nulls as equal and compare doubles by value (Spark
    normalises -0.0 and NaN in keys). Each (day, file) pair is first turned
    into a long that sorts like the pair (day number and the file's rank
    within its day, from a window over that day's files only), so the
    aggregation keeps fixed-width buffers and runs as a code-generated hash
    aggregation with a map-side partial step; a record repeated many times
    collapses in every task before the shuffle.
    """
    trips = _trips(spark, tables_dir)
    files = trips.select("source_day", "source_file").distinct()
    in_day = Window.partitionBy("source_day").orderBy("source_file")
    keyed_files = files.select(
        "source_day",
        "source_file",
        (F.unix_date("source_day").cast("long") * FILE_SLOTS + F.row_number().over(in_day)).alias("_arrival"),
    )
    keyed_files = bounded_broadcast(keyed_files)
    firsts = (
        trips.join(keyed_files, ["source_day", "source_file"])
        .groupBy(*RECORD_COLUMNS)
        .agg(F.min("_arrival").alias("_arrival"), F.count(F.lit(1)).alias("copies"))
    )
    return firsts.join(keyed_files, "_arrival").select(*RECORD_COLUMNS, "source_day", "source_file", "copies")


DEDUPE_TRIPS_SQL = f"""
SELECT {", ".join(RECORD_COLUMNS)},
       arg_min(source_day, (source_day, source_file)) AS source_day,
       arg_min(source_file, (source_day, source_file)) AS source_file,
       count(*) AS copies
FROM trip_records GROUP BY ALL
"""


def fare_reconciliation(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Trips whose total differs from the sum of its charges by more than
    ``tolerance``; a null charge counts as 0."""
    parts = [
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "congestion_surcharge",
        "airport_fee",
    ]
    parts_sum = None
    for p in parts:
        term = F.coalesce(F.col(p), F.lit(0.0))
        parts_sum = term if parts_sum is None else parts_sum + term
    return (
        _trips(spark, tables_dir)
        .select("source_day", "source_file", PICKUP, "total_amount", parts_sum.alias("parts_sum"))
        .withColumn("difference", F.col("total_amount") - F.col("parts_sum"))
        .where(F.abs("difference") > tolerance)
    )


FARE_RECONCILIATION_SQL = """
SELECT source_day, source_file, tpep_pickup_datetime, total_amount, parts_sum, total_amount - parts_sum AS difference
FROM (SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0)
              + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
              + coalesce(airport_fee, 0) AS parts_sum FROM trip_records)
WHERE abs(total_amount - parts_sum) > 0.005
"""


def speed_outliers(spark: SparkSession, tables_dir: str, max_mph: float = 80.0) -> DataFrame:
    """Trips with a positive duration and an average speed above ``max_mph``."""
    hours = seconds_between(PICKUP, DROPOFF) / F.lit(3600.0)
    return (
        _trips(spark, tables_dir)
        .select("source_day", "source_file", PICKUP, DROPOFF, "trip_distance", hours.alias("_hours"))
        .where(F.col("_hours") > 0)
        .withColumn("mph", F.col("trip_distance") / F.col("_hours"))
        .where(F.col("mph") > max_mph)
        .drop("_hours")
    )


SPEED_OUTLIERS_SQL = """
SELECT source_day, source_file, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       trip_distance / (date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0) AS mph
FROM trip_records
WHERE date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) > 0
  AND trip_distance / (date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0) > 80
"""


def quality_reasons(trips: DataFrame, zone_ids: DataFrame) -> DataFrame:
    """Add ``reasons``: the rules a trip row breaks, sorted, empty if none.

    Rules: drop-off not after pickup; pickup date after its folder day or
    more than 7 days before it; negative total; a pickup or drop-off zone
    not in the zone lookup; a rate code other than 1-6. Null values break
    no rule. ``zone_ids`` has one column ``locationid``.
    """
    pu = zone_ids.select(F.col("locationid").alias("_pu_known"))
    do = zone_ids.select(F.col("locationid").alias("_do_known"))
    t = trips.join(pu, trips["pulocationid"] == pu["_pu_known"], "left").join(
        do, trips["dolocationid"] == do["_do_known"], "left"
    )
    pdate = F.to_date(PICKUP)
    unknown_zone = (F.col("pulocationid").isNotNull() & F.col("_pu_known").isNull()) | (
        F.col("dolocationid").isNotNull() & F.col("_do_known").isNull()
    )
    rules = [  # in ascending order of their names
        ("bad_rate_code", F.col("ratecodeid").isNotNull() & ~F.col("ratecodeid").isin(1.0, 2.0, 3.0, 4.0, 5.0, 6.0)),
        ("dropoff_not_after_pickup", F.col(DROPOFF) <= F.col(PICKUP)),
        ("negative_total", F.col("total_amount") < 0),
        (
            "pickup_far_from_folder",
            (pdate > F.col("source_day")) | (pdate < F.date_sub(F.col("source_day"), 7)),
        ),
        ("unknown_zone", unknown_zone),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return t.withColumn("reasons", reasons).drop("_pu_known", "_do_known")


QUARANTINE_COLUMNS = [
    "source_day",
    "source_file",
    PICKUP,
    DROPOFF,
    "pulocationid",
    "dolocationid",
    "ratecodeid",
    "total_amount",
    "reasons",
]


def check_trips(
    spark: SparkSession, trips: DataFrame, zones: DataFrame, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate trips in one pass and write them split by outcome.

    Rows are written once, partitioned by ``outcome`` ('clean' or
    'quarantine'), so the input is scanned a single time; the two returned
    frames read those partitions back. Clean plus quarantine is the input.
    """
    zone_ids = bounded_broadcast(zones.select("locationid").distinct())
    checked = quality_reasons(trips, zone_ids).withColumn(
        "outcome", F.when(F.size("reasons") > 0, "quarantine").otherwise("clean")
    )
    # with a file open for each outcome, tasks don't sort their rows by it in memory
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 2):
        checked.write.mode("overwrite").partitionBy("outcome").parquet(output_path)
    written = spark.read.schema(checked.schema).parquet(output_path)  # an empty table leaves no file to infer it from
    clean = written.where(F.col("outcome") == "clean").drop("outcome", "reasons")
    quarantine = written.where(F.col("outcome") == "quarantine").drop("outcome")
    return clean, quarantine


def trip_quality_check(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Quarantined trip rows with the rules each breaks.

    Clean and quarantined rows are written to ``output_path`` (default: a
    new folder under the shared folder) in one pass, see
    :func:`check_trips`; the quarantined rows are read back from there.
    """
    trips = _trips(spark, tables_dir)
    zones = read_source_table(spark, tables_dir, "taxi_zones")
    if output_path is None:
        output_path = new_run_dir(spark, "trip-quality")
    _, quarantine = check_trips(spark, trips, zones, output_path)
    return quarantine.select(*QUARANTINE_COLUMNS)


TRIP_QUALITY_CHECK_SQL = """
WITH z AS (SELECT DISTINCT locationid FROM taxi_zones),
r AS (
  SELECT source_day, source_file, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
         ratecodeid, total_amount,
         list_filter([
           CASE WHEN ratecodeid IS NOT NULL AND ratecodeid NOT IN (1, 2, 3, 4, 5, 6) THEN 'bad_rate_code' END,
           CASE WHEN tpep_dropoff_datetime <= tpep_pickup_datetime THEN 'dropoff_not_after_pickup' END,
           CASE WHEN total_amount < 0 THEN 'negative_total' END,
           CASE WHEN CAST(tpep_pickup_datetime AS DATE) > source_day
                  OR CAST(tpep_pickup_datetime AS DATE) < source_day - INTERVAL 7 DAY THEN 'pickup_far_from_folder' END,
           CASE WHEN pulocationid NOT IN (SELECT locationid FROM z)
                  OR dolocationid NOT IN (SELECT locationid FROM z) THEN 'unknown_zone' END
         ], lambda x: x IS NOT NULL) AS reasons
  FROM trip_records)
SELECT * FROM r WHERE len(reasons) > 0
"""


# The rule names of :func:`quality_reasons`, in the same order.
QUALITY_RULES = [
    "bad_rate_code",
    "dropoff_not_after_pickup",
    "negative_total",
    "pickup_far_from_folder",
    "unknown_zone",
]


def compare_records(files: DataFrame, facts: DataFrame, record: list[str], day_col: str) -> DataFrame:
    """Per day, how many rows two tables have and how many copies of records one of them has more than the other.

    ``record`` names the columns that make up a record; nulls equal nulls.
    Every record is counted on both sides in one aggregation, which takes
    repeated rows together before anything is shuffled.
    """
    sides = files.select(*record, F.lit(1).alias("_file"), F.lit(0).alias("_fact")).union(
        facts.select(*record, F.lit(0), F.lit(1))
    )
    counted = sides.groupBy(*record).agg(F.sum("_file").alias("_files"), F.sum("_fact").alias("_facts"))
    more = F.col("_files") - F.col("_facts")
    return counted.groupBy(day_col).agg(
        F.sum("_files").alias("file_rows"),
        F.sum("_facts").alias("fact_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("extra_rows"),
    )


def quality_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter vendor (null as its own group) and rule: the trip rows
    breaking the rule and their share of the vendor's rows, for tracking
    which vendor's meters produce which defects. Rules without breaking
    rows are left out.

    One pass and one aggregation per vendor: the rules are evaluated per
    row as in the quarantine, counted with one conditional count each, and
    unpivoted.
    """
    trips = _trips(spark, tables_dir)
    zone_ids = bounded_broadcast(read_source_table(spark, tables_dir, "taxi_zones").select("locationid").distinct())
    checked = quality_reasons(trips, zone_ids)
    counts = checked.groupBy("vendorid").agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.array_contains("reasons", rule)).alias(rule) for rule in QUALITY_RULES],
    )
    stack = ", ".join(f"'{rule}', `{rule}`" for rule in QUALITY_RULES)
    return (
        counts.selectExpr("vendorid", "_total", f"stack({len(QUALITY_RULES)}, {stack}) AS (reason, rows)")
        .where(F.col("rows") > 0)
        .select("vendorid", "reason", "rows", (F.col("rows") / F.col("_total")).alias("share"))
    )


QUALITY_BY_VENDOR_SQL = """
WITH z AS (SELECT DISTINCT locationid FROM taxi_zones),
f AS (
  SELECT vendorid,
         (ratecodeid IS NOT NULL AND ratecodeid NOT IN (1, 2, 3, 4, 5, 6)) AS bad_rate_code,
         (tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_not_after_pickup,
         (total_amount < 0) AS negative_total,
         (CAST(tpep_pickup_datetime AS DATE) > source_day
          OR CAST(tpep_pickup_datetime AS DATE) < source_day - INTERVAL 7 DAY) AS pickup_far_from_folder,
         (pulocationid NOT IN (SELECT locationid FROM z) OR dolocationid NOT IN (SELECT locationid FROM z)) AS unknown_zone
  FROM trip_records),
c AS (
  SELECT vendorid, count(*) AS total,
         count(*) FILTER (WHERE bad_rate_code) AS bad_rate_code,
         count(*) FILTER (WHERE dropoff_not_after_pickup) AS dropoff_not_after_pickup,
         count(*) FILTER (WHERE negative_total) AS negative_total,
         count(*) FILTER (WHERE pickup_far_from_folder) AS pickup_far_from_folder,
         count(*) FILTER (WHERE unknown_zone) AS unknown_zone
  FROM f GROUP BY 1),
u AS (
  SELECT vendorid, total, 'bad_rate_code' AS reason, bad_rate_code AS rows FROM c
  UNION ALL SELECT vendorid, total, 'dropoff_not_after_pickup', dropoff_not_after_pickup FROM c
  UNION ALL SELECT vendorid, total, 'negative_total', negative_total FROM c
  UNION ALL SELECT vendorid, total, 'pickup_far_from_folder', pickup_far_from_folder FROM c
  UNION ALL SELECT vendorid, total, 'unknown_zone', unknown_zone FROM c)
SELECT vendorid, reason, rows, rows / total AS share FROM u WHERE rows > 0
"""


def fact_dimension_orphans(
    spark: SparkSession, tables_dir: str, start=None, end=None
) -> DataFrame:
    """Null and orphan keys of a fact window against the dimensions.

    Fact rows are those of folders ``start``..``end`` (default: every
    folder). The time dimension of the window covers its minutes, so a
    minute key is an orphan when it falls outside the window; payment and
    rate codes must be 1-6; zones must be in the zone lookup. All six checks
    are counted in one pass and unpivoted to one row per dimension.
    """
    trips = _trips(spark, tables_dir)
    if start is None or end is None:
        bounds = trips.agg(F.min("source_day"), F.max("source_day")).first()
        start = start or bounds[0]
        end = end or bounds[1]
    s, e = validate_window(start, end)
    lo = dt.datetime.combine(s, dt.time())
    hi = dt.datetime.combine(e + dt.timedelta(days=1), dt.time())
    window = trips.where(F.col("source_day").between(F.lit(s), F.lit(e)))
    pu = _zone_ids(spark, tables_dir, "_pu_known")
    do = _zone_ids(spark, tables_dir, "_do_known")
    t = window.join(pu, window["pulocationid"] == pu["_pu_known"], "left").join(
        do, window["dolocationid"] == do["_do_known"], "left"
    )

    def outside(col):
        minute = truncate_ntz(col, "minute")
        return (minute < F.lit(lo.isoformat(" ")).cast("timestamp_ntz")) | (
            minute >= F.lit(hi.isoformat(" ")).cast("timestamp_ntz")
        )

    rate = cast_code("ratecodeid")
    checks = {
        "pickup_time": (F.col(PICKUP).isNull(), outside(PICKUP)),
        "dropoff_time": (F.col(DROPOFF).isNull(), outside(DROPOFF)),
        "payment": (F.col("payment_type").isNull(), ~F.col("payment_type").between(1, 6)),
        "ratecode": (rate.isNull(), ~rate.between(1, 6)),
        "pickup_location": (F.col("pulocationid").isNull(), F.col("_pu_known").isNull()),
        "dropoff_location": (F.col("dolocationid").isNull(), F.col("_do_known").isNull()),
    }
    aggs = []
    for name, (is_null, orphan) in checks.items():
        aggs.append(F.count_if(is_null).alias(f"{name}__null"))
        aggs.append(F.count_if(~is_null & orphan).alias(f"{name}__orphan"))
    counts = t.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__null`, `{n}__orphan`" for n in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) AS (dimension, null_keys, orphan_rows)")


def fact_dimension_orphans_sql(start: str | None = None, end: str | None = None) -> str:
    """Same result in DuckDB; without dates, the whole landed day range."""
    lo = f"DATE '{start}'" if start else "(SELECT min(source_day) FROM trip_records)"
    hi = f"DATE '{end}'" if end else "(SELECT max(source_day) FROM trip_records)"
    return f"""
WITH w AS (SELECT {lo} AS lo, {hi} AS hi),
f AS (SELECT t.* FROM trip_records t, w WHERE t.source_day BETWEEN w.lo AND w.hi),
z AS (SELECT DISTINCT locationid FROM taxi_zones),
k AS (
  SELECT date_trunc('minute', tpep_pickup_datetime) AS pt, date_trunc('minute', tpep_dropoff_datetime) AS dt_,
         payment_type, TRY_CAST(trunc(ratecodeid) AS INTEGER) AS rc, pulocationid, dolocationid,
         CAST(w.lo AS TIMESTAMP) AS t0, CAST(w.hi AS TIMESTAMP) + INTERVAL 1 DAY AS t1 FROM f, w)
SELECT 'pickup_time' AS dimension, count(*) FILTER (WHERE pt IS NULL) AS null_keys,
       count(*) FILTER (WHERE pt < t0 OR pt >= t1) AS orphan_rows FROM k
UNION ALL SELECT 'dropoff_time', count(*) FILTER (WHERE dt_ IS NULL), count(*) FILTER (WHERE dt_ < t0 OR dt_ >= t1) FROM k
UNION ALL SELECT 'payment', count(*) FILTER (WHERE payment_type IS NULL),
       count(*) FILTER (WHERE payment_type NOT BETWEEN 1 AND 6) FROM k
UNION ALL SELECT 'ratecode', count(*) FILTER (WHERE rc IS NULL), count(*) FILTER (WHERE rc NOT BETWEEN 1 AND 6) FROM k
UNION ALL SELECT 'pickup_location', count(*) FILTER (WHERE pulocationid IS NULL),
       count(*) FILTER (WHERE pulocationid NOT IN (SELECT locationid FROM z)) FROM k
UNION ALL SELECT 'dropoff_location', count(*) FILTER (WHERE dolocationid IS NULL),
       count(*) FILTER (WHERE dolocationid NOT IN (SELECT locationid FROM z)) FROM k
"""


FACT_DIMENSION_ORPHANS_SQL = fact_dimension_orphans_sql()


def zone_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone names that, ignoring case and outer spaces, belong to several ids."""
    zones = read_source_table(spark, tables_dir, "taxi_zones").where(F.col("zone").isNotNull())
    return (
        zones.groupBy(F.lower(F.trim(F.col("zone"))).alias("clean_name"))
        .agg(
            F.array_sort(F.collect_set("locationid")).alias("ids"),
            F.array_sort(F.collect_set("borough")).alias("boroughs"),
        )
        .where(F.size("ids") >= 2)
    )


ZONE_NAME_CONFLICTS_SQL = """
SELECT lower(trim(zone, ' ')) AS clean_name, list_sort(list(DISTINCT locationid)) AS ids,
       list_sort(list(DISTINCT borough) FILTER (WHERE borough IS NOT NULL)) AS boroughs
FROM taxi_zones WHERE zone IS NOT NULL GROUP BY 1 HAVING count(DISTINCT locationid) >= 2
"""


def duplicate_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles stored under more than one id, compared exactly."""
    return (
        read_source_table(spark, tables_dir, "books")
        .groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("copies") >= 2)
    )


DUPLICATE_BOOKS_SQL = """
SELECT name, count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM books GROUP BY name HAVING count(*) >= 2
"""

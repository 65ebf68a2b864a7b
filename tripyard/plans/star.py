"""The star schema: dimensions, the trip fact, and queries over them.

Dimensions: ``dimlocation`` (zone lookup), ``dimpayment`` and
``dimratecode`` (fixed code tables), ``dimtime`` (one row per minute). The
fact keeps every trip column, recasts the rate code to int and adds
``tripid`` plus the two minute keys that join to ``dimtime.timeid``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.codes import PAYMENT_TYPES, RATE_CODES, cast_code, payment_label
from tripyard.functions.timekeys import (
    minute_key,
    shift_years_py,
    truncate_ntz,
    validate_window,
)
from tripyard.operators.lookup import DEFAULT_BROADCAST_ROWS, bounded_broadcast, zone_lookup
from tripyard.sources.tables import read_source_table

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
MINUTES_PER_DAY = 1440

DIM_TIME_COLUMNS = ["timeid", "Date", "dayofmonth", "weekofyear", "month", "year", "hour", "minute"]

# Days between requested dates and the data a daily run works on.
DAILY_LAG_DAYS = 731

# Trip ids of one day number: 2^46 leaves room for 70 trillion rows a day.
TRIP_ID_DAY_FACTOR = 2**46


# ---------------------------------------------------------------- dimensions


def _code_table(spark: SparkSession, rows: list[tuple], names: tuple[str, str], types: tuple[str, str]) -> DataFrame:
    """A small literal table generated in the JVM, so the optimizer knows its
    size and broadcasts it in joins."""
    structs = [
        F.struct(F.lit(a).cast(types[0]).alias(names[0]), F.lit(b).cast(types[1]).alias(names[1])) for a, b in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def dim_payment_frame(spark: SparkSession) -> DataFrame:
    return _code_table(
        spark, [(label, code) for code, label in PAYMENT_TYPES], ("paymenttype", "paymenttypeid"), ("string", "long")
    )


def dim_ratecode_frame(spark: SparkSession) -> DataFrame:
    return _code_table(spark, RATE_CODES, ("ratecodeid", "ratedescription"), ("long", "string"))


def dim_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment dimension of ``trip_records.payment_type``: six fixed codes.

    Only the trip table's schema is consulted (to confirm the key column);
    no trip value changes the dimension.
    """
    trips = read_source_table(spark, tables_dir, "trip_records")
    if "payment_type" not in trips.columns:
        raise ValueError("trip_records has no payment_type column")
    return dim_payment_frame(spark)


def dim_ratecode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rate-code dimension of ``trip_records.ratecodeid``: six fixed codes."""
    trips = read_source_table(spark, tables_dir, "trip_records")
    if "ratecodeid" not in trips.columns:
        raise ValueError("trip_records has no ratecodeid column")
    return dim_ratecode_frame(spark)


DIM_PAYMENT_SQL = """
SELECT * FROM (VALUES ('Credit card', 1::BIGINT), ('Cash', 2), ('No charge', 3), ('Dispute', 4),
                      ('Unknown', 5), ('Voided trip', 6)) t(paymenttype, paymenttypeid)
"""

DIM_RATECODE_SQL = """
SELECT * FROM (VALUES (1::BIGINT, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
                      (5, 'Negotiated fare'), (6, 'Group ride')) t(ratecodeid, ratedescription)
"""


def time_columns(ts: str = "Date") -> list:
    """Columns of ``dimtime`` derived from a zone-less minute timestamp."""
    c = F.col(ts)
    return [
        minute_key(c).alias("timeid"),
        c.alias("Date"),
        F.dayofmonth(c).cast("int").alias("dayofmonth"),
        F.weekofyear(c).cast("int").alias("weekofyear"),
        F.month(c).cast("int").alias("month"),
        F.year(c).cast("int").alias("year"),
        F.hour(c).cast("int").alias("hour"),
        F.minute(c).cast("int").alias("minute"),
    ]


def minute_spine(spark: SparkSession, start: dt.date, end: dt.date, end_style: str = "day") -> DataFrame:
    """One ``Date`` row per minute from ``start`` 00:00 through ``end`` 23:59
    (``end_style='day'``) or through ``end`` 00:00 (``'midnight'``).

    Generated with ``spark.range``, so the minutes are produced in parallel
    partitions instead of one exploded array.
    """
    if end_style not in ("day", "midnight"):
        raise ValueError("end_style must be 'day' or 'midnight'")
    s, e = validate_window(start, end)
    days = (e - s).days
    n = (days + 1) * MINUTES_PER_DAY if end_style == "day" else days * MINUTES_PER_DAY + 1
    origin = F.lit(s.isoformat() + " 00:00:00").cast("timestamp_ntz")
    return spark.range(n).select((origin + F.make_dt_interval(mins=F.col("id"))).alias("Date"))


def time_dimension(
    spark: SparkSession, start, end, year_offset: int = 0, end_style: str = "day"
) -> DataFrame:
    """Minute-grain time dimension over a window moved back ``year_offset``
    calendar years (29 February becomes 28 February)."""
    s, e = validate_window(start, end)
    s, e = shift_years_py(s, year_offset), shift_years_py(e, year_offset)
    return minute_spine(spark, s, e, end_style).select(*time_columns())


def _batch_run(runs: DataFrame, run_id) -> dict:
    if run_id is None:
        rows = (
            runs.where((F.col("mode") == "batch") & (F.col("start_date") <= F.col("end_date")))
            .orderBy("requested_at", "run_id")
            .limit(1)
            .collect()
        )
    else:
        rows = runs.where(F.col("run_id") == F.lit(run_id)).limit(1).collect()
    if not rows:
        raise ValueError(f"no batch run {run_id!r}")
    row = rows[0].asDict()
    if row["mode"] != "batch":
        raise ValueError(f"run {row['run_id']} is a {row['mode']!r} run, not a batch run")
    if row["start_date"] is None or row["end_date"] is None:
        raise ValueError(f"run {row['run_id']} lacks a start or end date")
    if row["start_date"] > row["end_date"]:
        raise ValueError(f"run {row['run_id']} starts after it ends")
    return row


def dim_time(spark: SparkSession, tables_dir: str, run_id=None, end_style: str = "day") -> DataFrame:
    """Time dimension over the year-shifted window of one batch run request
    (default: the earliest requested one that has a valid window)."""
    row = _batch_run(read_source_table(spark, tables_dir, "run_requests"), run_id)
    return time_dimension(
        spark, row["start_date"], row["end_date"], row["data_year_offset"] or 0, end_style
    )


def dim_time_sql(start: str, end: str) -> str:
    return f"""
SELECT (year(d) * 100000000 + month(d) * 1000000 + day(d) * 10000 + hour(d) * 100 + minute(d))::BIGINT AS timeid,
       d AS "Date", day(d)::INT AS dayofmonth, weekofyear(d)::INT AS weekofyear, month(d)::INT AS month,
       year(d)::INT AS year, hour(d)::INT AS hour, minute(d)::INT AS minute
FROM (SELECT unnest(generate_series(TIMESTAMP '{start} 00:00:00', TIMESTAMP '{end} 23:59:00', INTERVAL 1 MINUTE)) AS d)
"""


def window_minutes(windows: DataFrame) -> DataFrame:
    """Distinct minutes of many (start_date, end_date, data_year_offset)
    windows, each shifted back its offset in calendar years.

    Windows are expanded to distinct days first, so overlapping windows cost
    nothing extra; days are spread over partitions and each expands to its
    1,440 minutes with a generator.
    """
    valid = windows.where(
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )
    offset = F.coalesce(F.col("data_year_offset"), F.lit(0))
    days = valid.select(
        F.explode(
            F.sequence(F.add_months("start_date", -12 * offset), F.add_months("end_date", -12 * offset))
        ).alias("_day")
    ).distinct()
    minutes = days.select(
        "_day", F.explode(F.sequence(F.lit(0), F.lit(MINUTES_PER_DAY - 1))).alias("_m")
    )
    ts = F.to_timestamp_ntz(F.date_format("_day", "yyyy-MM-dd")) + F.make_dt_interval(mins=F.col("_m"))
    return minutes.select(ts.alias("Date")).select(*time_columns())


# ---------------------------------------------------------------- the fact

FACT_SOURCE_COLUMNS = [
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
    "source_day",
    "source_file",
]
FACT_COLUMNS = FACT_SOURCE_COLUMNS + ["tripid", "tpep_pickup_datetime_minute", "tpep_dropoff_datetime_minute"]


LANDED_PATH = r"/(\d{4}/\d{2}/\d{2})/([^/]+)$"


def folder_day(path: Column) -> Column:
    """The day of the landed folder that holds a file; null outside such folders."""
    return F.translate(F.regexp_extract(path, LANDED_PATH, 1), "/", "-").cast("date")


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``folder_day``, and ``source_day`` and ``source_file`` where the files do not
    carry them, from each row's file path (``.../YYYY/MM/DD/<name>``).

    Must be applied directly to a file scan; folders read with recursive
    lookup yield no partition columns, so the day comes from the path.
    """
    path = F.col("_metadata.file_path")
    folder = folder_day(path)
    added = {"folder_day": folder}
    if "source_day" not in df.columns:
        added["source_day"] = folder
    if "source_file" not in df.columns:
        added["source_file"] = F.regexp_extract(path, LANDED_PATH, 2)
    return df.withColumns(added)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: the Parquet file a row came from and its
    index inside it. Must be applied directly to a file scan."""
    return df.withColumn("_file", F.col("_metadata.file_path")).withColumn("_row", F.col("_metadata.row_index"))


def file_offsets(df: DataFrame, day_col: str = "source_day") -> DataFrame:
    """One row per (day, file): the id offset of the file within its day.

    Files of a day are ordered by path; each gets the span of rows of the
    files before it. Built from the file positions alone.
    """
    return _offsets_in_day(df.groupBy(day_col, "_file").agg((F.max("_row") + 1).alias("_span")), day_col)


def folder_offsets(df: DataFrame) -> DataFrame:
    """:func:`file_offsets` by ``folder_day`` for whole files: their rows are counted, which reads no column."""
    return offsets_of_files(df.groupBy("_file").agg(F.count("*").alias("_span")))


def offsets_of_files(spans: DataFrame) -> DataFrame:
    """:func:`folder_offsets` of files whose numbers of rows (``_span``) are known; a file's day is taken from its path."""
    return _offsets_in_day(spans.withColumn("folder_day", folder_day(F.col("_file"))), "folder_day")


def _offsets_in_day(spans: DataFrame, day_col: str) -> DataFrame:
    before = Window.partitionBy(day_col).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return spans.select(day_col, "_file", F.coalesce(F.sum("_span").over(before), F.lit(0)).alias("_offset"))


def day_id_base(day: Column) -> Column:
    """The smallest trip id of a day."""
    return F.unix_date(day).cast("long") * F.lit(TRIP_ID_DAY_FACTOR)


def with_trip_ids(
    df: DataFrame,
    day_col: str = "source_day",
    id_col: str = "tripid",
    offsets: DataFrame | None = None,
    files_at_once: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add a trip id unique across every load: :func:`day_id_base` +
    offset of the file within the day + row index in the file.

    Ids depend only on a day's files, so reloading a day reproduces them and
    other days keep theirs. The per-file offsets (one row per file) are
    broadcast. If there are more than ``files_at_once``, the files are read in
    groups of that size, so rows are never shuffled, sorted or gathered. Rows
    without ``day_col`` take it from ``offsets``.
    """
    if offsets is None:
        offsets = file_offsets(df, day_col)
    groups = max(1, -(-offsets.count() // files_at_once))
    group = F.pmod(F.xxhash64("_file"), F.lit(groups))
    parts = [(df, offsets)] if groups == 1 else [(df.where(group == i), offsets.where(group == i)) for i in range(groups)]
    keys = [name for name in (day_col, "_file") if name in df.columns]
    joined = reduce(DataFrame.union, (rows.join(F.broadcast(own), keys, "left") for rows, own in parts))
    return joined.withColumn(id_col, day_id_base(F.col(day_col)) + F.col("_offset") + F.col("_row")).drop("_offset")


def trip_fact(
    bronze: DataFrame,
    ids: str = "file_position",
    offsets: DataFrame | None = None,
    day_col: str = "source_day",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Fact rows from a bronze scan: rate code recast to int (truncating;
    NaN and out-of-range become null), ``tripid`` and the two minute keys.

    ``ids='file_position'`` (default) gives ids stable across reloads and
    needs ``bronze`` to be a direct file scan (``offsets``, from
    :func:`file_offsets` over the same scan, may be passed in to reuse a
    materialised copy); ``'monotonic'`` uses ``monotonically_increasing_id()``,
    unique only within one run. ``day_col`` names the day that ids count
    within; it is kept if it is not a fact column, as are ``extra`` columns.
    """
    if ids == "file_position":
        placed = bronze if "_row" in bronze.columns else with_file_position(bronze)
        base = with_trip_ids(placed, day_col, offsets=offsets)
    elif ids == "monotonic":
        base = bronze.withColumn("tripid", F.monotonically_increasing_id())
    else:
        raise ValueError("ids must be 'file_position' or 'monotonic'")
    return base.withColumns(
        {
            "ratecodeid": cast_code("ratecodeid"),
            "tpep_pickup_datetime_minute": minute_key(PICKUP),
            "tpep_dropoff_datetime_minute": minute_key(DROPOFF),
        }
    ).select(*dict.fromkeys([*FACT_COLUMNS, *extra, day_col]))


# ---------------------------------------------------------------- star queries


def resolve_star(
    trips: DataFrame,
    payment_dim: DataFrame,
    rate_dim: DataFrame,
    location_dim: DataFrame,
    payment_rows: int | None = None,
    rate_rows: int | None = None,
) -> DataFrame:
    """Left-join trips to every dimension (location in both roles).

    Each dimension is broadcast after a size check (``*_rows`` give the
    size of code tables built in the job), so the trip side is never
    shuffled. Dimensions must be unique in their keys.
    """
    pay = bounded_broadcast(
        payment_dim.select(F.col("paymenttypeid").alias("_pay"), F.col("paymenttype").alias("payment_label")),
        known_rows=payment_rows,
    )
    rate = bounded_broadcast(
        rate_dim.select(F.col("ratecodeid").alias("_rate"), F.col("ratedescription").alias("rate_description")),
        known_rows=rate_rows,
    )
    locations = bounded_broadcast(location_dim)
    pu = zone_lookup(locations, "pickup_", "_pu")
    do = zone_lookup(locations, "dropoff_", "_do")
    t = trips.withColumn("_rate_key", cast_code("ratecodeid"))
    t = t.join(pay, t["payment_type"] == pay["_pay"], "left")
    t = t.join(rate, t["_rate_key"] == rate["_rate"], "left")
    t = t.join(pu, t["pulocationid"] == pu["_pu"], "left")
    t = t.join(do, t["dolocationid"] == do["_do"], "left")
    return t.drop("_pay", "_rate", "_rate_key", "_pu", "_do")


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its payment label, rate description, pickup and
    drop-off zone, and pickup time attributes; no trip dropped or repeated."""
    trips = read_source_table(spark, tables_dir, "trip_records").select(
        "source_day", "source_file", PICKUP, "pulocationid", "dolocationid", "payment_type", "ratecodeid", "total_amount"
    )
    zones = read_source_table(spark, tables_dir, "taxi_zones")
    joined = resolve_star(
        trips, dim_payment_frame(spark), dim_ratecode_frame(spark), zones, len(PAYMENT_TYPES), len(RATE_CODES)
    )
    return joined.select(
        "source_day",
        "source_file",
        PICKUP,
        "pulocationid",
        "dolocationid",
        "payment_type",
        "ratecodeid",
        "total_amount",
        "payment_label",
        "rate_description",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        minute_key(PICKUP).alias("pickup_timeid"),
        F.hour(PICKUP).cast("int").alias("pickup_hour"),
        F.weekofyear(PICKUP).cast("int").alias("pickup_weekofyear"),
    )


_PAYMENT_CASE = (
    "CASE {c} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge' "
    "WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END"
)
_RATE_CASE = (
    "CASE TRY_CAST(trunc({c}) AS INTEGER) WHEN 1 THEN 'Standard rate' WHEN 2 THEN 'JFK' WHEN 3 THEN 'Newark' "
    "WHEN 4 THEN 'Nassau or Westchester' WHEN 5 THEN 'Negotiated fare' WHEN 6 THEN 'Group ride' END"
)

STAR_JOIN_SQL = f"""
SELECT t.source_day, t.source_file, t.tpep_pickup_datetime, t.pulocationid, t.dolocationid, t.payment_type,
       t.ratecodeid, t.total_amount, {_PAYMENT_CASE.format(c='t.payment_type')} AS payment_label,
       {_RATE_CASE.format(c='t.ratecodeid')} AS rate_description,
       p.borough AS pickup_borough, p.zone AS pickup_zone, d.borough AS dropoff_borough, d.zone AS dropoff_zone,
       (year(t.tpep_pickup_datetime) * 100000000 + month(t.tpep_pickup_datetime) * 1000000
        + day(t.tpep_pickup_datetime) * 10000 + hour(t.tpep_pickup_datetime) * 100
        + minute(t.tpep_pickup_datetime))::BIGINT AS pickup_timeid,
       hour(t.tpep_pickup_datetime)::INT AS pickup_hour, weekofyear(t.tpep_pickup_datetime)::INT AS pickup_weekofyear
FROM trip_records t LEFT JOIN taxi_zones p ON t.pulocationid = p.locationid
LEFT JOIN taxi_zones d ON t.dolocationid = d.locationid
"""


def _ntz(day: dt.date) -> F.Column:
    return F.lit(day.isoformat() + " 00:00:00").cast("timestamp_ntz")


def star_summary(
    spark: SparkSession, tables_dir: str, first=None, last=None, max_rows: int = 5000
) -> DataFrame:
    """Dashboard query: trips, revenue and mean distance by pickup borough
    and payment label for pickups on ``first``..``last`` (inclusive; either
    may be open), sorted by revenue, at most ``max_rows`` rows.

    The date range is a range predicate on the raw timestamp, so it reaches
    the Parquet scan as a pushed filter.
    """
    trips = read_source_table(spark, tables_dir, "trip_records")
    if first is not None and last is not None:
        validate_window(first, last)
    if first is not None:
        trips = trips.where(F.col(PICKUP) >= _ntz(validate_window(first, first)[0]))
    if last is not None:
        end = validate_window(last, last)[0] + dt.timedelta(days=1)
        trips = trips.where(F.col(PICKUP) < _ntz(end))
    zones = zone_lookup(read_source_table(spark, tables_dir, "taxi_zones").select("locationid", "borough"), "pickup_", "_pu")
    joined = trips.join(bounded_broadcast(zones), F.col("pulocationid") == F.col("_pu"), "left")
    return (
        joined.groupBy("pickup_borough", payment_label("payment_type").alias("payment_label"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.avg("trip_distance").alias("avg_distance"),
        )
        .orderBy(
            F.col("revenue").desc(),
            F.col("pickup_borough").asc_nulls_last(),
            F.col("payment_label").asc_nulls_last(),
        )
        .limit(max_rows)
    )


STAR_SUMMARY_SQL = f"""
SELECT p.borough AS pickup_borough, {_PAYMENT_CASE.format(c='t.payment_type')} AS payment_label,
       count(*) AS trips, sum(t.total_amount) AS revenue, avg(t.trip_distance) AS avg_distance
FROM trip_records t LEFT JOIN taxi_zones p ON t.pulocationid = p.locationid
GROUP BY 1, 2 ORDER BY revenue DESC, pickup_borough ASC NULLS LAST, payment_label ASC NULLS LAST LIMIT 5000
"""


def hourly_rate_summary(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Trips and revenue by pickup hour and rate description for the folders
    ``start``..``end`` (default: all). Rows are chosen by folder day, so
    late rows and odd timestamps of those folders count."""
    trips = read_source_table(spark, tables_dir, "trip_records")
    if start is not None or end is not None:
        s, e = validate_window(start, end)
        trips = trips.where(F.col("source_day").between(F.lit(s), F.lit(e)))
    rate = bounded_broadcast(
        dim_ratecode_frame(spark).select(F.col("ratecodeid").alias("_rate"), F.col("ratedescription").alias("rate_description")),
        known_rows=len(RATE_CODES),
    )
    t = trips.select(PICKUP, "total_amount", cast_code("ratecodeid").alias("_rate_key"))
    return (
        t.join(rate, t["_rate_key"] == rate["_rate"], "left")
        .groupBy(F.hour(PICKUP).cast("int").alias("pickup_hour"), "rate_description")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def hourly_rate_summary_sql(start: str | None = None, end: str | None = None) -> str:
    where = f"WHERE source_day BETWEEN DATE '{start}' AND DATE '{end}'" if start else ""
    return f"""
SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, {_RATE_CASE.format(c='ratecodeid')} AS rate_description,
       count(*) AS trips, sum(total_amount) AS revenue
FROM trip_records {where} GROUP BY 1, 2
"""


HOURLY_RATE_SUMMARY_SQL = hourly_rate_summary_sql()


def demand_gaps(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    """Minutes of ``first``..``last`` (whole days) with no pickup anywhere.

    The minute spine is generated in parallel and anti-joined with the
    distinct pickup minutes of the window; the window predicate reaches the
    scan. Default window: the first to the last landed folder day.
    """
    trips = read_source_table(spark, tables_dir, "trip_records")
    if first is None or last is None:
        bounds = trips.agg(F.min("source_day"), F.max("source_day")).first()
        first = first or bounds[0]
        last = last or bounds[1]
    s, e = validate_window(first, last)
    busy = (
        trips.where((F.col(PICKUP) >= _ntz(s)) & (F.col(PICKUP) < _ntz(e + dt.timedelta(days=1))))
        .select(truncate_ntz(PICKUP, "minute").alias("Date"))
        .distinct()
    )
    spine = minute_spine(spark, s, e, "day")
    return spine.join(busy, "Date", "left_anti").select(minute_key("Date").alias("timeid"), F.col("Date").alias("minute_start"))


def demand_gaps_sql(first: str | None = None, last: str | None = None) -> str:
    """Same result in DuckDB; without dates, the first to the last landed day."""
    lo = f"TIMESTAMP '{first} 00:00:00'" if first else "CAST((SELECT min(source_day) FROM trip_records) AS TIMESTAMP)"
    hi = f"TIMESTAMP '{last} 00:00:00'" if last else "CAST((SELECT max(source_day) FROM trip_records) AS TIMESTAMP)"
    return f"""
WITH s AS (SELECT unnest(generate_series({lo}, {hi} + INTERVAL 1439 MINUTE, INTERVAL 1 MINUTE)) AS m),
b AS (SELECT DISTINCT date_trunc('minute', tpep_pickup_datetime) AS m FROM trip_records)
SELECT (year(m) * 100000000 + month(m) * 1000000 + day(m) * 10000 + hour(m) * 100 + minute(m))::BIGINT AS timeid,
       m AS minute_start
FROM s WHERE m NOT IN (SELECT m FROM b WHERE m IS NOT NULL)
"""


DEMAND_GAPS_SQL = demand_gaps_sql()

# The time dimension of the earliest requested batch run, shifted back its
# data_year_offset in calendar years.
DIM_TIME_SQL = """
WITH r AS (SELECT start_date - coalesce(data_year_offset, 0) * INTERVAL 1 YEAR AS s,
                  end_date - coalesce(data_year_offset, 0) * INTERVAL 1 YEAR AS e
           FROM run_requests WHERE mode = 'batch' AND start_date <= end_date ORDER BY requested_at, run_id LIMIT 1),
m AS (SELECT unnest(generate_series(CAST((SELECT s FROM r) AS TIMESTAMP),
                                    CAST((SELECT e FROM r) AS TIMESTAMP) + INTERVAL 1439 MINUTE, INTERVAL 1 MINUTE)) AS d)
SELECT (year(d) * 100000000 + month(d) * 1000000 + day(d) * 10000 + hour(d) * 100 + minute(d))::BIGINT AS timeid,
       d AS "Date", day(d)::INT AS dayofmonth, weekofyear(d)::INT AS weekofyear, month(d)::INT AS month,
       year(d)::INT AS year, hour(d)::INT AS hour, minute(d)::INT AS minute
FROM m
"""


STAR_TABLES = ["facttrip", "dimlocation", "dimpayment", "dimratecode", "dimtime"]


def query_star(spark: SparkSession, namespace: str, sql: str, args: dict | None = None) -> DataFrame:
    """Ad-hoc SQL with bound parameters over the published tables of a namespace, under their short names.

    Only the days and columns that the query asks for are read.
    """
    for name in STAR_TABLES:
        spark.table(f"{namespace}.{name}").createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def publish_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Register the star schema over the raw tables as temporary views:
    ``facttrip``, ``dimlocation``, ``dimpayment``, ``dimratecode`` and
    ``dimtime`` (minutes of the landed folder days)."""
    trips = read_source_table(spark, tables_dir, "trip_records")
    fact = trip_fact(trips)
    fact.createOrReplaceTempView("facttrip")
    read_source_table(spark, tables_dir, "taxi_zones").createOrReplaceTempView("dimlocation")
    dim_payment_frame(spark).createOrReplaceTempView("dimpayment")
    dim_ratecode_frame(spark).createOrReplaceTempView("dimratecode")
    span = trips.agg(F.min("source_day").alias("start_date"), F.max("source_day").alias("end_date")).withColumn(
        "data_year_offset", F.lit(0)
    )
    window_minutes(span).createOrReplaceTempView("dimtime")
    return STAR_TABLES


DEFAULT_SQL = """
SELECT l.Borough AS pickup_borough, r.ratedescription, count(*) AS trips, sum(f.total_amount) AS revenue
FROM facttrip f
LEFT JOIN dimlocation l ON f.pulocationid = l.locationid
LEFT JOIN dimratecode r ON f.ratecodeid = r.ratecodeid
WHERE f.source_day BETWEEN :first_day AND :last_day
GROUP BY 1, 2
"""


def sql_query(spark: SparkSession, tables_dir: str, sql: str | None = None, args: dict | None = None) -> DataFrame:
    """Ad-hoc SQL with bound parameters over the published star schema.

    Parameters are bound by Spark (``:name`` markers), never interpolated
    into the text. The default query reports trips and revenue by pickup
    borough and rate description over the whole folder range.
    """
    publish_views(spark, tables_dir)
    if sql is None:
        sql = DEFAULT_SQL
        if args is None:
            bounds = read_source_table(spark, tables_dir, "trip_records").agg(
                F.min("source_day"), F.max("source_day")
            ).first()
            args = {"first_day": bounds[0], "last_day": bounds[1]}
    return spark.sql(sql, args=args or {})

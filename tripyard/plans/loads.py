"""Silver loads: dimensions, the trip fact, and the daily increment.

Tables live in the Spark catalog under one namespace. The fact table is
partitioned by ``folder_day`` (the landed folder's day), so reloading days
rewrites exactly those partitions and keeps every other day.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripyard.functions.codes import cast_code
from tripyard.functions.timekeys import date_range_days, shift_years_py, validate_window
from tripyard.operators.lookup import bounded_broadcast
from tripyard.plans import ingest
from tripyard.plans.drift import read_drifted_days
from tripyard.plans.quality import compare_records, quality_reasons
from tripyard.plans.star import (
    DAILY_LAG_DAYS,
    DIM_TIME_COLUMNS,
    FACT_COLUMNS,
    FACT_SOURCE_COLUMNS,
    dim_payment_frame,
    day_id_base,
    dim_ratecode_frame,
    folder_day,
    folder_offsets,
    offsets_of_files,
    time_dimension,
    trip_fact,
    window_minutes,
    with_file_position,
    with_lineage,
)
from tripyard.session import setting
from tripyard.sinks import versions
from tripyard.sinks.tables import ensure_namespace, ensure_table, recreate_table, write_table
from tripyard.sources.files import day_folder, existing_day_folders, read_csv_raw, read_csv_typed, read_day_range

FOLDER_DAY = "folder_day"

# Opening a landed file takes about as long as reading 256 KB. With Spark's default of 4 MB, a task
# reads a handful of small files, and the many tasks each write shuffle files of their own.
OPEN_COST = "spark.sql.files.openCostInBytes", 256 << 10


def _namespace_of(table: str) -> str:
    return table.rsplit(".", 1)[0]


def dim_location_from_csv(spark: SparkSession, zones_csv: str) -> DataFrame:
    """The zone lookup file as the location dimension, column types inferred."""
    return read_csv_typed(spark, zones_csv)


def append_new_minutes(spark: SparkSession, minutes: DataFrame, table: str) -> None:
    """Append only minutes whose ``timeid`` is not in ``table`` yet.

    The anti-join makes reloading a window a no-op and keeps existing rows
    untouched, whatever the order in which windows arrive.
    """
    ensure_table(spark, minutes.select(*DIM_TIME_COLUMNS), table)
    existing = spark.table(table).select("timeid")
    new = minutes.select(*DIM_TIME_COLUMNS).join(existing, "timeid", "left_anti")
    write_table(spark, new, table, mode="append")


def load_dimensions(
    spark: SparkSession,
    zones_csv: str,
    namespace: str,
    start,
    end,
    year_offset: int = 0,
    location: str | None = None,
) -> DataFrame:
    """Publish dimlocation, dimpayment, dimratecode and dimtime.

    The three lookups are replaced on every run; dimtime gains only the
    minutes of the window it lacks, so reruns never duplicate a key.
    Returns (table_name, row_count) after the run.
    """
    validate_window(start, end)
    ensure_namespace(spark, namespace, location)
    lookups = {
        "dimlocation": dim_location_from_csv(spark, zones_csv),
        "dimpayment": dim_payment_frame(spark),
        "dimratecode": dim_ratecode_frame(spark),
    }
    for name, df in lookups.items():
        write_table(spark, df, f"{namespace}.{name}", mode="overwrite")
    append_new_minutes(spark, time_dimension(spark, start, end, year_offset), f"{namespace}.dimtime")
    counts = [
        (name, spark.table(f"{namespace}.{name}").count())
        for name in ("dimlocation", "dimpayment", "dimratecode", "dimtime")
    ]
    schema = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(counts, schema)


def extend_time_dimension(spark: SparkSession, windows: DataFrame, table: str) -> DataFrame:
    """Merge the minutes of many (start_date, end_date, data_year_offset)
    windows into ``table``; windows with a null date or start after end add
    nothing. Returns the table."""
    ensure_namespace(spark, _namespace_of(table))
    append_new_minutes(spark, window_minutes(windows), table)
    return spark.table(table).select(*DIM_TIME_COLUMNS)


def batch_windows(runs: DataFrame) -> DataFrame:
    """Time-dimension windows of the batch run requests."""
    return runs.where(F.col("mode") == "batch").select("start_date", "end_date", "data_year_offset")


def shifted_days(start, end, year_offset: int) -> list[dt.date]:
    s, e = validate_window(start, end)
    return date_range_days(shift_years_py(s, year_offset), shift_years_py(e, year_offset))


def _after_stored(spark: SparkSession, offsets: DataFrame, table: str, days: list[dt.date]) -> DataFrame:
    """Move each day's offsets behind the ids that ``table`` holds for it; only those days' partitions are read."""
    if not spark.catalog.tableExists(table):
        return offsets
    stored = (
        spark.table(table)
        .where(F.col(FOLDER_DAY).isin(days))
        .groupBy(FOLDER_DAY)
        .agg((F.max("tripid") - day_id_base(F.col(FOLDER_DAY)) + 1).alias("_used"))
    )
    moved = F.col("_offset") + F.coalesce("_used", F.lit(0))
    return offsets.join(stored, FOLDER_DAY, "left").withColumn("_offset", moved).drop("_used")


def stage_trip_facts(
    spark: SparkSession,
    bronze: DataFrame,
    table: str,
    after_stored: bool = False,
    fmt: str | None = None,
    spans: DataFrame | None = None,
) -> versions.Staged:
    """Write the fact rows of landed files where readers of ``table`` don't look yet.

    ``bronze`` is a direct file scan, or carries the columns of
    ``with_lineage`` and ``with_file_position``. With ``after_stored``, ids
    continue after those that the table holds for the same days. ``spans``
    has the number of rows (``_span``) of every ``_file``, if it is known.
    """
    placed = bronze if "_row" in bronze.columns else with_file_position(with_lineage(bronze))
    with setting(spark, *OPEN_COST):
        # one row per file: computed once, by a scan that reads no column
        scanned = folder_offsets(placed) if spans is None else offsets_of_files(spans)
        offsets = scanned.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if after_stored:
                days = [row[0] for row in scanned.select(FOLDER_DAY).distinct().collect()]
                offsets = _after_stored(spark, scanned, table, days)
            extra = [name for name in placed.columns if name not in FACT_COLUMNS and not name.startswith("_")]
            facts = trip_fact(placed.drop(FOLDER_DAY), offsets=offsets, day_col=FOLDER_DAY, extra=extra)
            # a task that reads many small files would write one for each of their days
            return versions.stage(spark, table, facts.hint("rebalance", F.col(FOLDER_DAY)), FOLDER_DAY, fmt)
        finally:
            scanned.unpersist()


def load_trip_facts(
    spark: SparkSession,
    bronze_root: str,
    table: str,
    start,
    end,
    year_offset: int = 0,
    mode: str = "replace_days",
    on_missing: str = "error",
    check_schema: bool = False,
    reconcile: bool = False,
    fmt: str | None = None,
) -> DataFrame:
    """Load the landed folders of a window into the fact table, published in one step.

    Dates are validated first; one folder per day of the year-shifted window
    is read (a missing folder fails unless ``on_missing='skip'``). Modes:
    ``append`` adds rows, ``overwrite`` replaces the whole table,
    ``replace_days`` replaces the window's days that have a folder.
    A row belongs to the day of its folder (``folder_day``, the partition
    column), whatever ``source_day`` its file states. Appended rows get ids
    after those stored for their day, so ids stay unique.
    ``check_schema`` verifies first that every folder has the same column
    types; ``reconcile`` accepts files that differ and adds their new columns
    to the table. ``fmt`` is the file format of a new table. Returns the
    table's rows.
    """
    days = shifted_days(start, end, year_offset)
    if reconcile:
        bronze = read_drifted_days(spark, bronze_root, days, on_missing)
    else:
        bronze = read_day_range(spark, bronze_root, start, end, year_offset, on_missing=on_missing, check_schema=check_schema)
    folders = existing_day_folders(spark, bronze_root, days)
    days = [day for day in days if day_folder(bronze_root, day) in folders]
    staged = stage_trip_facts(spark, bronze, table, after_stored=mode == "append", fmt=fmt)
    versions.commit(spark, table, staged, FOLDER_DAY, mode, days if mode == "replace_days" else None)
    rows = spark.table(table)
    own = {*FACT_COLUMNS, FOLDER_DAY, versions.LOAD_NO}
    return rows.select(*FACT_COLUMNS, *(name for name in rows.columns if name not in own))


def publish_checked_days(
    spark: SparkSession,
    bronze_root: str,
    table: str,
    zones: DataFrame,
    start,
    end,
    max_share: float = 0.05,
    on_missing: str = "error",
) -> DataFrame:
    """Stage landed days, check each as a whole, and publish those with few bad rows.

    A row is bad if it breaks a rule of :func:`quality_reasons`. Days with at
    most ``max_share`` of bad rows replace their earlier facts, bad rows
    included, all in one step. The others keep the facts they had, and their
    staged rows go to ``<table>_held_back`` for review, without being copied.
    Returns (source_day, rows, bad_rows, bad_share, published) per day.
    """
    days = shifted_days(start, end, 0)
    bronze = with_file_position(with_lineage(read_day_range(spark, bronze_root, start, end, on_missing=on_missing)))
    checked = quality_reasons(bronze, bounded_broadcast(zones.select("locationid").distinct()))
    # one row per file, for the check and for the trip ids
    files = checked.groupBy("_file").agg(F.count("*").alias("_span"), F.count_if(F.size("reasons") > 0).alias("_bad"))
    files = files.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = stage_trip_facts(spark, bronze, table, spans=files)
        counts = files.groupBy(folder_day(F.col("_file")).alias("source_day")).agg(
            F.sum("_span").alias("rows"), F.sum("_bad").alias("bad_rows")
        )
        share = F.col("bad_rows") / F.col("rows")
        report = counts.select("*", share.alias("bad_share"), (share <= max_share).alias("published")).orderBy("source_day")
        found = report.collect()  # one row per day
    finally:
        files.unpersist()
    versions.commit(spark, table, staged, FOLDER_DAY, days=[row.source_day for row in found if row.published])
    held = f"{table}_held_back"
    waiting = versions.for_table(spark, staged, held, [row.source_day for row in found if not row.published])
    versions.commit(spark, held, waiting, FOLDER_DAY, days=[day for day in days if day in staged.folders])
    return spark.createDataFrame(found, report.schema)


def compact_facts(spark: SparkSession, table: str, target_bytes: int = 128 << 20, fmt: str | None = None) -> DataFrame:
    """Rewrite days that many small loads left in many files; report every day's rows, ids, revenue and files."""
    files = lambda: versions.data_files(spark, versions.live_parts(versions.ledger(spark, table)))
    before = files()
    versions.compact(spark, table, target_bytes, fmt)
    after = files()
    counts = [(day, len(sizes), len(after[day])) for day, sizes in before.items()]  # one row per day
    days = F.broadcast(spark.createDataFrame(counts, f"{FOLDER_DAY} date, files_before long, files_after long"))
    return (
        spark.table(table)
        .groupBy(FOLDER_DAY)
        .agg(F.count("*").alias("rows"), F.count_distinct("tripid").alias("trip_ids"), F.sum("total_amount").alias("revenue"))
        .join(days, FOLDER_DAY)
        .select(F.col(FOLDER_DAY).alias("source_day"), "rows", "trip_ids", "revenue", "files_before", "files_after")
    )


def reconcile_facts(spark: SparkSession, bronze: DataFrame, table: str) -> DataFrame:
    """Rows that the fact table lost, holds twice or holds with other values than the landed files, per source day."""
    files = bronze.withColumn("ratecodeid", cast_code("ratecodeid"))
    return compare_records(files, spark.table(table), FACT_SOURCE_COLUMNS, "source_day")


def replay_range(first: dt.date, last: dt.date, year_offset: int) -> tuple[dt.date, dt.date]:
    """The earliest shortest range of requested days whose source days, ``year_offset`` years before, hold first..last."""
    start = shift_years_py(first, -year_offset)
    return start, start + (last - shift_years_py(start, year_offset))


def backfill_star(
    spark: SparkSession,
    listing: DataFrame,
    fetcher,
    landing_root: str,
    status_path: str,
    zones_csv: str,
    namespace: str,
    start,
    end,
    year_offset: int = 2,
    concurrency: int = 10,
    fmt: str | None = None,
) -> DataFrame:
    """Replay a range of days into the star schema: land, publish dimensions, load facts.

    The source days ``year_offset`` years earlier are landed under the
    requested days. If a file fails, an error stops the run before anything is
    loaded; files that landed stay, and a rerun copies and loads all days
    afresh, replacing what an earlier run loaded. The time dimension covers the
    source days. Returns the range's fact rows with their requested day
    (``load_day``).
    """
    start, end = validate_window(start, end)
    statuses = ingest.land_range_shifted(
        spark, listing, start, end, year_offset, landing_root, fetcher, status_path, concurrency
    )
    _stop_if_failed(statuses, f"{start}..{end}")
    first = shift_years_py(start, year_offset)
    load_dimensions(spark, zones_csv, namespace, first, first + (end - start))
    table = f"{namespace}.facttrip"
    load_trip_facts(spark, landing_root, table, start, end, on_missing="skip", reconcile=True, fmt=fmt)
    in_range = spark.table(table).where(F.col(FOLDER_DAY).between(F.lit(start), F.lit(end)))
    return in_range.select(*FACT_COLUMNS, F.col(FOLDER_DAY).alias("load_day"))


def _stop_if_failed(statuses: DataFrame, what: str) -> None:
    failed = statuses.where(F.col("status") != "success").select("target_day", "name", "error").limit(5).collect()
    if failed:
        raise RuntimeError(f"landing {what} failed for {[f'{row.target_day}/{row.name}: {row.error}' for row in failed]}")


def daily_increment(
    spark: SparkSession,
    run_date,
    listing: DataFrame,
    fetcher,
    landing_root: str,
    status_path: str,
    zones_csv: str,
    namespace: str,
) -> DataFrame:
    """One daily run: land the data day D = run date - 731 days, stop if any
    file failed, refresh the dimensions for D, then replace D's fact rows.
    Returns the fact rows of folder D. Rerunning changes nothing.
    """
    r, _ = validate_window(run_date, run_date)
    day = r - dt.timedelta(days=DAILY_LAG_DAYS)
    statuses = ingest.land_day(spark, listing, day, landing_root, fetcher, status_path)
    _stop_if_failed(statuses, str(day))
    load_dimensions(spark, zones_csv, namespace, day, day, 0)
    table = f"{namespace}.facttrip"
    load_trip_facts(spark, landing_root, table, day, day, 0, "replace_days")
    return spark.table(table).where(F.col(FOLDER_DAY) == F.lit(day)).select(*FACT_COLUMNS)


def csv_to_table(
    spark: SparkSession, csv_path: str, table: str, location: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Replace ``table`` with a headered CSV's rows, every column as text,
    and read it back. Dropping and recreating lets the schema change."""
    ensure_namespace(spark, _namespace_of(table), location)
    recreate_table(spark, read_csv_raw(spark, csv_path, multi_line=multi_line), table)
    return spark.table(table)


def run_request(
    spark: SparkSession,
    request: dict,
    listing: DataFrame,
    fetcher,
    landing_root: str,
    status_path: str,
    zones_csv: str,
    namespace: str,
) -> DataFrame:
    """Execute one landing run request (a ``run_requests`` row as a dict).

    A daily request runs :func:`daily_increment` for its run date; a batch
    request lands its range from the source days ``data_year_offset`` years
    earlier, filed under the requested dates, with ``concurrency`` days in
    flight, and returns the copy statuses.
    """
    mode = request.get("mode")
    if mode == "daily":
        return daily_increment(
            spark, request["run_date"], listing, fetcher, landing_root, status_path, zones_csv, namespace
        )
    if mode == "batch":
        return ingest.land_range_shifted(
            spark,
            listing,
            request["start_date"],
            request["end_date"],
            request.get("data_year_offset") or 0,
            landing_root,
            fetcher,
            status_path,
            request.get("concurrency") or 10,
        )
    raise ValueError(f"unknown run mode {mode!r}")

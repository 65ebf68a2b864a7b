"""Audit of the landing runs: requested days, copy attempts and the source listing.

``copy_log`` may hold an attempt twice (identical rows); every query here
first keeps one row per ``attempt_id``. Statuses are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.functions.timekeys import shift_years
from tripyard.sources.tables import read_source_table

DAILY_LAG_DAYS = 731


def _table(spark, tables_dir, name) -> DataFrame:
    return read_source_table(spark, tables_dir, name)


def attempts(copy_log: DataFrame) -> DataFrame:
    """One row per attempt id (rows logged twice are identical copies)."""
    return copy_log.dropDuplicates(["attempt_id"])


def parquet_entries(listing: DataFrame) -> DataFrame:
    """Listing entries that are data files: names ending in '.parquet'."""
    return listing.where(F.col("name").endswith(".parquet"))


def expand_run_days(runs: DataFrame) -> DataFrame:
    """(run_id, mode, target_day, source_day, day_index) for every request.

    Daily runs land the day ``run_date - 731 days`` under itself. Batch runs
    cover start..end; day i is filed under ``start + i`` and read from
    ``(start - data_year_offset years) + i`` (29 February becomes 28
    February), so the pairing holds across leap days. Invalid requests (a
    null needed date, start after end, another mode) give no rows.
    """
    daily = runs.where(
        (F.col("mode") == "daily") & F.col("run_date").isNotNull()
    ).select(
        "run_id",
        "mode",
        F.date_sub("run_date", DAILY_LAG_DAYS).alias("target_day"),
        F.date_sub("run_date", DAILY_LAG_DAYS).alias("source_day"),
        F.lit(0).alias("day_index"),
    )
    batch = (
        runs.where(
            (F.col("mode") == "batch")
            & F.col("start_date").isNotNull()
            & F.col("end_date").isNotNull()
            & (F.col("start_date") <= F.col("end_date"))
        )
        .select(
            "run_id",
            "mode",
            "start_date",
            shift_years("start_date", F.coalesce("data_year_offset", F.lit(0))).alias("_first_source"),
            F.explode(F.sequence(F.lit(0), F.datediff("end_date", "start_date"))).alias("day_index"),
        )
        .select(
            "run_id",
            "mode",
            F.date_add("start_date", F.col("day_index")).alias("target_day"),
            F.date_add("_first_source", F.col("day_index")).alias("source_day"),
            F.col("day_index").cast("int").alias("day_index"),
        )
    )
    return daily.unionByName(batch)


def resolve_run_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing request expanded to its (requested day, source day) pairs."""
    return expand_run_days(_table(spark, tables_dir, "run_requests"))


RESOLVE_RUN_DAYS_SQL = """
SELECT run_id, mode, CAST(run_date - INTERVAL 731 DAY AS DATE) AS target_day,
       CAST(run_date - INTERVAL 731 DAY AS DATE) AS source_day, 0 AS day_index
FROM run_requests WHERE mode = 'daily' AND run_date IS NOT NULL
UNION ALL
SELECT run_id, mode, CAST(start_date + i * INTERVAL 1 DAY AS DATE),
       CAST(start_date - coalesce(data_year_offset, 0) * INTERVAL 1 YEAR + i * INTERVAL 1 DAY AS DATE), CAST(i AS INTEGER)
FROM run_requests, range(0, 100000) r(i)
WHERE mode = 'batch' AND start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
  AND i <= date_diff('day', start_date, end_date)
"""


def landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files landed per requested day of each run, plus a total row per run
    (target_day null). Skipped days count as processed with zero files."""
    runs = _table(spark, tables_dir, "run_requests")
    days = expand_run_days(runs).select("run_id", "target_day")
    landed = (
        attempts(_table(spark, tables_dir, "copy_log"))
        .where(F.col("status") == "success")
        .groupBy("run_id", "target_day")
        .agg(F.count_distinct("name").alias("files_landed"))
    )
    day_rows = days.join(landed, ["run_id", "target_day"], "left").select(
        "run_id",
        "target_day",
        F.lit(1).cast("long").alias("days_processed"),
        F.coalesce("files_landed", F.lit(0)).cast("long").alias("files_landed"),
    )
    per_run = day_rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_days"), F.sum("files_landed").alias("_files")
    )
    totals = runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id",
        F.lit(None).cast("date").alias("target_day"),
        F.coalesce("_days", F.lit(0)).cast("long").alias("days_processed"),
        F.coalesce("_files", F.lit(0)).cast("long").alias("files_landed"),
    )
    return day_rows.unionByName(totals)


def landing_report_sql() -> str:
    return f"""
WITH d AS ({RESOLVE_RUN_DAYS_SQL}),
a AS (SELECT DISTINCT ON (attempt_id) * FROM copy_log),
l AS (SELECT run_id, target_day, count(DISTINCT name) AS files_landed FROM a WHERE status = 'success' GROUP BY 1, 2),
dr AS (SELECT d.run_id, d.target_day, 1::BIGINT AS days_processed, coalesce(l.files_landed, 0)::BIGINT AS files_landed
       FROM d LEFT JOIN l USING (run_id, target_day))
SELECT * FROM dr
UNION ALL
SELECT r.run_id, NULL::DATE, coalesce(count(dr.run_id), 0)::BIGINT, coalesce(sum(dr.files_landed), 0)::BIGINT
FROM run_requests r LEFT JOIN dr USING (run_id) GROUP BY r.run_id
"""


def latest_listing(listing: DataFrame) -> DataFrame:
    """One entry per (source_day, name): the one listed last, ties by the
    smallest uri. The window partitions are single file names."""
    w = Window.partitionBy("source_day", "name").orderBy(F.col("listed_at").desc(), F.col("uri").asc())
    return listing.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def pending_files(run_days: DataFrame, listing: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Listed .parquet files of each run's requested days without a
    successful copy (from any run) to the same target day and name."""
    entries = latest_listing(parquet_entries(listing)).select("source_day", "name", "uri")
    candidates = run_days.select("run_id", "target_day", "source_day").join(entries, "source_day")
    landed = (
        copy_log.where(F.col("status") == "success").select("target_day", "name").distinct()
    )
    return candidates.join(landed, ["target_day", "name"], "left_anti").select(
        "run_id", "target_day", "source_day", "name", "uri"
    )


def resume_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files still to land, per run and requested day, after a stop."""
    return pending_files(
        expand_run_days(_table(spark, tables_dir, "run_requests")),
        _table(spark, tables_dir, "source_files"),
        _table(spark, tables_dir, "copy_log"),
    )


def resume_landing_sql() -> str:
    return f"""
WITH d AS ({RESOLVE_RUN_DAYS_SQL}),
e AS (SELECT source_day, name, uri FROM (
        SELECT *, row_number() OVER (PARTITION BY source_day, name ORDER BY listed_at DESC, uri ASC) AS rn
        FROM source_files WHERE suffix(name, '.parquet')) WHERE rn = 1),
s AS (SELECT DISTINCT target_day, name FROM copy_log WHERE status = 'success')
SELECT d.run_id, d.target_day, d.source_day, e.name, e.uri
FROM d JOIN e ON d.source_day = e.source_day
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.target_day = d.target_day AND s.name = e.name)
"""


def landing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed data files that no run ever copied successfully, with their
    number of attempts and the status of the latest one ('timeout' wins a
    tie with 'failed')."""
    listing = parquet_entries(_table(spark, tables_dir, "source_files")).select("source_day", "name").distinct()
    log = attempts(_table(spark, tables_dir, "copy_log"))
    landed = log.where(F.col("status") == "success").select("source_day", "name").distinct()
    gaps = listing.join(landed, ["source_day", "name"], "left_anti")
    priority = F.when(F.col("status") == "timeout", 2).when(F.col("status") == "failed", 1).otherwise(0)
    history = log.groupBy("source_day", "name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct(F.col("started_at"), priority.alias("_p"), F.col("status"))).alias("_last"),
    )
    return gaps.join(history, ["source_day", "name"], "left").select(
        "source_day",
        "name",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("_last.status").alias("last_status"),
    )


LANDING_GAPS_SQL = """
WITH l AS (SELECT DISTINCT source_day, name FROM source_files WHERE suffix(name, '.parquet')),
a AS (SELECT DISTINCT ON (attempt_id) * FROM copy_log),
g AS (SELECT * FROM l WHERE NOT EXISTS (
        SELECT 1 FROM a WHERE a.status = 'success' AND a.source_day = l.source_day AND a.name = l.name)),
h AS (SELECT source_day, name, count(*) AS attempts,
             arg_max(status, (started_at, CASE status WHEN 'timeout' THEN 2 WHEN 'failed' THEN 1 ELSE 0 END)) AS last_status
      FROM a GROUP BY 1, 2)
SELECT g.source_day, g.name, coalesce(h.attempts, 0)::BIGINT AS attempts, h.last_status
FROM g LEFT JOIN h USING (source_day, name)
"""


def http_code(error: F.Column) -> F.Column:
    """Integer of the three digits after a leading 'HTTP ', else null."""
    digits = F.regexp_extract(error, r"^HTTP ([0-9]{3})", 1)
    return F.when(digits != "", digits.cast("int"))


def copy_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and timed-out attempts by status and HTTP code."""
    failed = attempts(_table(spark, tables_dir, "copy_log")).where(F.col("status") != "success")
    return failed.groupBy("status", http_code(F.col("error")).alias("http_code")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("source_day", "name").alias("files"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    )


COPY_FAILURE_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM copy_log)
SELECT status, TRY_CAST(regexp_extract(error, '^HTTP ([0-9]{3})', 1) AS INTEGER) AS http_code,
       count(*) AS attempts, count(DISTINCT (source_day, name)) AS files,
       min(started_at) AS first_at, max(started_at) AS last_at
FROM a WHERE status <> 'success' GROUP BY 1, 2
"""


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per run request: validity, requested days and copy outcomes."""
    runs = _table(spark, tables_dir, "run_requests")
    days = expand_run_days(runs).groupBy("run_id").agg(F.count(F.lit(1)).alias("_days"))
    log = attempts(_table(spark, tables_dir, "copy_log"))
    success = F.col("status") == "success"
    per_run = log.groupBy("run_id").agg(
        F.count_distinct("target_day", "name").alias("_attempted"),
        F.count_distinct(F.when(success, F.struct("target_day", "name"))).alias("_landed"),
        F.count_if(F.col("finished_at").isNull()).alias("_open"),
        F.sum(F.when(success, F.col("size_bytes"))).alias("_bytes"),
    )
    out = runs.select("run_id", "mode").join(days, "run_id", "left").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id",
        "mode",
        (F.coalesce("_days", zero) > 0).alias("valid"),
        F.coalesce("_days", zero).cast("long").alias("days_requested"),
        F.coalesce("_attempted", zero).cast("long").alias("files_attempted"),
        F.coalesce("_landed", zero).cast("long").alias("files_landed"),
        (F.coalesce("_attempted", zero) - F.coalesce("_landed", zero)).cast("long").alias("files_failed"),
        F.coalesce("_open", zero).cast("long").alias("open_attempts"),
        F.coalesce("_bytes", zero).cast("long").alias("bytes_landed"),
    )


def run_outcomes_sql() -> str:
    return f"""
WITH d AS (SELECT run_id, count(*) AS days FROM ({RESOLVE_RUN_DAYS_SQL}) GROUP BY 1),
a AS (SELECT DISTINCT ON (attempt_id) * FROM copy_log),
p AS (SELECT run_id, count(DISTINCT (target_day, name)) AS att,
             count(DISTINCT (target_day, name)) FILTER (WHERE status = 'success') AS landed,
             count(*) FILTER (WHERE finished_at IS NULL) AS open_,
             sum(size_bytes) FILTER (WHERE status = 'success') AS bytes
      FROM a GROUP BY 1)
SELECT r.run_id, r.mode, coalesce(d.days, 0) > 0 AS valid, coalesce(d.days, 0)::BIGINT AS days_requested,
       coalesce(p.att, 0)::BIGINT AS files_attempted, coalesce(p.landed, 0)::BIGINT AS files_landed,
       (coalesce(p.att, 0) - coalesce(p.landed, 0))::BIGINT AS files_failed,
       coalesce(p.open_, 0)::BIGINT AS open_attempts, coalesce(p.bytes, 0)::BIGINT AS bytes_landed
FROM run_requests r LEFT JOIN d USING (run_id) LEFT JOIN p USING (run_id)
"""


def listed_sizes(listing: DataFrame) -> DataFrame:
    """Size of every listed name of a day, by the entry listed last; the largest of equally late ones."""
    last = F.max(F.struct("listed_at", "size_bytes")).alias("_last")
    return listing.groupBy("source_day", "name").agg(last).select("source_day", "name", F.col("_last.size_bytes").alias("listed_bytes"))


def size_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful copies whose written size differs from the listed size
    (the entry listed last; ties by the largest size)."""
    listed = listed_sizes(_table(spark, tables_dir, "source_files"))
    ok = attempts(_table(spark, tables_dir, "copy_log")).where(F.col("status") == "success")
    return (
        ok.join(listed, ["source_day", "name"], "inner")
        .where(~F.col("size_bytes").eqNullSafe(F.col("listed_bytes")))
        .select(
            "attempt_id",
            "run_id",
            "target_day",
            "source_day",
            "name",
            F.col("size_bytes").alias("written_bytes"),
            "listed_bytes",
        )
    )


SIZE_MISMATCHES_SQL = """
WITH l AS (SELECT source_day, name, arg_max(size_bytes, (listed_at, size_bytes)) AS listed_bytes
           FROM source_files GROUP BY 1, 2),
a AS (SELECT DISTINCT ON (attempt_id) * FROM copy_log)
SELECT a.attempt_id, a.run_id, a.target_day, a.source_day, a.name, a.size_bytes AS written_bytes, l.listed_bytes
FROM a JOIN l USING (source_day, name)
WHERE a.status = 'success' AND a.size_bytes IS DISTINCT FROM l.listed_bytes
"""


def missing_source_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between the first and last listed day without a non-empty data
    file, with the number of distinct names listed for them."""
    listing = _table(spark, tables_dir, "source_files")
    span = listing.agg(F.min("source_day").alias("_lo"), F.max("source_day").alias("_hi"))
    days = span.select(F.explode(F.sequence("_lo", "_hi")).alias("source_day"))
    with_data = (
        parquet_entries(listing).where(F.col("size_bytes") > 0).select("source_day").distinct()
    )
    entries = listing.groupBy("source_day").agg(F.count_distinct("name").alias("entries"))
    return (
        days.join(with_data, "source_day", "left_anti")
        .join(entries, "source_day", "left")
        .select("source_day", F.coalesce("entries", F.lit(0)).cast("long").alias("entries"))
    )


MISSING_SOURCE_DAYS_SQL = """
WITH b AS (SELECT min(source_day) AS lo, max(source_day) AS hi FROM source_files),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS source_day FROM b),
e AS (SELECT source_day, count(DISTINCT name) AS entries FROM source_files GROUP BY 1)
SELECT d.source_day, coalesce(e.entries, 0)::BIGINT AS entries FROM d LEFT JOIN e USING (source_day)
WHERE NOT EXISTS (SELECT 1 FROM source_files s WHERE s.source_day = d.source_day
                  AND suffix(s.name, '.parquet') AND s.size_bytes > 0)
"""


def late_file_reload_days(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Landing days with files that landed after ``cutoff``, the time the
    fact table was last loaded, so their fact rows need a reload.

    Without ``cutoff`` the start of the latest successful fact load is used.
    """
    log = attempts(_table(spark, tables_dir, "copy_log"))
    if cutoff is None:
        limit = _table(spark, tables_dir, "fact_loads").where(F.col("status") == "success").agg(F.max("started_at")).scalar()
    else:
        limit = F.lit(str(cutoff)).cast("timestamp_ntz")
    late = log.where((F.col("status") == "success") & (F.col("finished_at") > limit))
    return late.groupBy("target_day").agg(
        F.count_distinct("name").alias("late_files"),
        F.min("finished_at").alias("first_landed_at"),
        F.max("finished_at").alias("last_landed_at"),
    )


LATE_FILE_RELOAD_DAYS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM copy_log)
SELECT target_day, count(DISTINCT name) AS late_files, min(finished_at) AS first_landed_at,
       max(finished_at) AS last_landed_at
FROM a WHERE status = 'success' AND finished_at > (SELECT max(started_at) FROM fact_loads WHERE status = 'success')
GROUP BY 1
"""


def landing_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed source day: the non-empty data files listed, those landed
    by a successful copy (from any run), those still missing, and whether
    the day is complete, so a fact load can skip or wait for incomplete days.
    """
    listing = _table(spark, tables_dir, "source_files")
    listed = (
        parquet_entries(listing).where(F.col("size_bytes") > 0).select("source_day", "name").distinct()
    )
    landed = (
        attempts(_table(spark, tables_dir, "copy_log"))
        .where(F.col("status") == "success")
        .select("source_day", "name")
        .distinct()
        .withColumn("_landed", F.lit(1))
    )
    days = listing.select("source_day").distinct()
    per_day = (
        listed.join(landed, ["source_day", "name"], "left")
        .groupBy("source_day")
        .agg(F.count(F.lit(1)).alias("_listed"), F.count("_landed").alias("_landed"))
    )
    return days.join(per_day, "source_day", "left").select(
        "source_day",
        F.coalesce("_listed", F.lit(0)).cast("long").alias("listed_files"),
        F.coalesce("_landed", F.lit(0)).cast("long").alias("landed_files"),
        (F.coalesce("_listed", F.lit(0)) - F.coalesce("_landed", F.lit(0))).cast("long").alias("missing_files"),
        (F.coalesce("_listed", F.lit(0)) == F.coalesce("_landed", F.lit(0))).alias("complete"),
    )


LANDING_COMPLETENESS_SQL = """
WITH l AS (SELECT DISTINCT source_day, name FROM source_files WHERE suffix(name, '.parquet') AND size_bytes > 0),
s AS (SELECT DISTINCT source_day, name FROM (SELECT DISTINCT ON (attempt_id) * FROM copy_log) WHERE status = 'success'),
p AS (SELECT l.source_day, count(*) AS listed, count(s.name) AS landed
      FROM l LEFT JOIN s USING (source_day, name) GROUP BY 1)
SELECT d.source_day, coalesce(p.listed, 0)::BIGINT AS listed_files, coalesce(p.landed, 0)::BIGINT AS landed_files,
       (coalesce(p.listed, 0) - coalesce(p.landed, 0))::BIGINT AS missing_files,
       coalesce(p.listed, 0) = coalesce(p.landed, 0) AS complete
FROM (SELECT DISTINCT source_day FROM source_files) d LEFT JOIN p USING (source_day)
"""


def fact_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day in the fact table: its last successful load, the latest successful landing of its files, and whether
    files landed after that load began, so that the day must be loaded again."""
    done = lambda name: _table(spark, tables_dir, name).where(F.col("status") == "success")
    loaded = done("fact_loads").groupBy("fact_day").agg(F.max("started_at").alias("last_load_at"))
    landed = done("copy_log").groupBy(F.col("target_day").alias("fact_day")).agg(F.max("finished_at").alias("last_landed_at"))
    late = F.coalesce(F.col("last_landed_at") > F.col("last_load_at"), F.lit(False))
    return loaded.join(landed, "fact_day", "left").select("*", late.alias("needs_reload"))


FACT_FRESHNESS_SQL = """
SELECT fact_day, last_load_at, last_landed_at, coalesce(last_landed_at > last_load_at, false) AS needs_reload
FROM (SELECT fact_day, max(started_at) AS last_load_at FROM fact_loads WHERE status = 'success' GROUP BY 1)
LEFT JOIN (SELECT target_day AS fact_day, max(finished_at) AS last_landed_at FROM copy_log WHERE status = 'success' GROUP BY 1)
USING (fact_day)
"""


def damaged_files(listing: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Landed files whose size is unknown or differs from the listed one.

    The landed file is the one written by the latest successful attempt.
    Files without a listing entry are left out.
    """
    last = F.max_by(F.struct("source_day", "size_bytes"), F.struct("started_at", "attempt_id"))
    landed = copy_log.where(F.col("status") == "success").groupBy("target_day", "name").agg(last.alias("_last"))
    return (
        landed.select("target_day", "name", "_last.source_day", F.col("_last.size_bytes").alias("landed_bytes"))
        .join(listed_sizes(listing), ["source_day", "name"])
        .where(~F.col("landed_bytes").eqNullSafe(F.col("listed_bytes")))
        .select("target_day", "name", "source_day", "landed_bytes", "listed_bytes")
    )


DAMAGED_FILES_SQL = """
WITH l AS (SELECT source_day, name, arg_max(size_bytes, (listed_at, size_bytes)) AS listed_bytes FROM source_files GROUP BY 1, 2),
c AS (SELECT target_day, name, source_day, size_bytes AS landed_bytes FROM copy_log WHERE status = 'success'
      QUALIFY row_number() OVER (PARTITION BY target_day, name ORDER BY started_at DESC, attempt_id DESC) = 1)
SELECT target_day, name, source_day, landed_bytes, listed_bytes FROM c JOIN l USING (source_day, name)
WHERE landed_bytes IS DISTINCT FROM listed_bytes
"""

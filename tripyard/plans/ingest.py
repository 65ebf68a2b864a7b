"""Landing: copy source day folders, byte for byte, into the landing area.

The work is a manifest DataFrame with one row per file to copy; executors
copy the files of their partition and return one status row each, so the
copy scales with the cluster instead of one process. The number of
partitions bounds the files (and so the days) in flight. Each file is written under a
temporary name and then renamed over the target, so a retried task
replaces, never corrupts, an earlier copy. Statuses are written once to a
status folder and read back, so later actions never repeat the copies.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.timekeys import shift_years_py, validate_window
from tripyard.plans.landing_audit import damaged_files, expand_run_days, latest_listing, parquet_entries, pending_files
from tripyard.session import ship_package
from tripyard.sources.fetch import open_location

STATUS_SCHEMA = (
    "target_day date, source_day date, name string, size_bytes bigint, status string, error string"
)
CHUNK_BYTES = 8 * 1024 * 1024


def plan_days(
    spark: SparkSession, start, end, year_offset: int = 0, label: str = "requested"
) -> DataFrame:
    """(target_day, source_day, day_index) for an inclusive requested range.

    Day i is read from ``S0 + i``, where S0 is ``start`` moved back
    ``year_offset`` calendar years (29 February becomes 28 February), and
    filed under the requested day ``start + i`` (``label='requested'``) or
    under its source day (``label='source'``), so a later fact load can read
    the folders with or without the same offset. Start after end is an error.
    """
    s, e = validate_window(start, end)
    if year_offset < 0:
        raise ValueError("year_offset must be >= 0")
    if label not in ("requested", "source"):
        raise ValueError("label must be 'requested' or 'source'")
    first_source = shift_years_py(s, year_offset)
    n = (e - s).days + 1
    source_day = F.date_add(F.lit(first_source), F.col("id").cast("int"))
    target_day = F.date_add(F.lit(s), F.col("id").cast("int")) if label == "requested" else source_day
    return spark.range(n).select(
        target_day.alias("target_day"),
        source_day.alias("source_day"),
        F.col("id").cast("int").alias("day_index"),
    )


def with_day_paths(days: DataFrame, source_root: str, landing_root: str) -> DataFrame:
    """Add ``source_dir`` (``year=Y/month=M/day=D``, unpadded) and
    ``target_dir`` (``YYYY/MM/DD``, zero-padded) to a day plan."""
    src = source_root.rstrip("/")
    dst = landing_root.rstrip("/")
    return days.withColumns(
        {
            "source_dir": F.format_string(
                f"{src}/year=%d/month=%d/day=%d",
                F.year("source_day"),
                F.month("source_day"),
                F.dayofmonth("source_day"),
            ),
            "target_dir": F.concat(F.lit(dst + "/"), F.date_format("target_day", "yyyy/MM/dd")),
        }
    )


def build_manifest(days: DataFrame, listing: DataFrame) -> DataFrame:
    """Files to copy: the .parquet entries listed for each day's source day,
    one per name (a name listed twice is copied once)."""
    entries = latest_listing(parquet_entries(listing)).select("source_day", "name", "uri")
    return days.join(entries, "source_day").select("target_day", "source_day", "name", "uri")


def target_path(landing_root: str, day: dt.date, name: str) -> str:
    return f"{landing_root.rstrip('/')}/{day:%Y/%m/%d}/{name}"


def _copy_one(fetcher, uri: str, dest: str, expected: int | None = None) -> int:
    """Copy one file; it takes its place only if it is complete, and has the ``expected`` size if one is given."""
    filesystem, path = open_location(dest)
    folder = path.rsplit("/", 1)[0]
    filesystem.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{path.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.inprogress"
    written = 0
    try:
        with fetcher.open(uri) as src, filesystem.open_output_stream(tmp) as out:
            while True:
                chunk = src.read(CHUNK_BYTES)
                if not chunk:
                    break
                out.write(chunk)
                written += len(chunk)
            announced = (getattr(src, "headers", None) or {}).get("Content-Length")
        if announced is not None and int(announced) != written:
            raise OSError(f"cut off after {written} of {announced} bytes")
        if expected is not None and expected != written:
            raise OSError(f"{written} bytes instead of the {expected} listed")
        filesystem.move(tmp, path)
    except BaseException:
        try:
            filesystem.delete_file(tmp)
        except Exception:
            pass
        raise
    return written


def _copy_partition(landing_root: str, fetcher):
    def run(batches):
        from tripyard.sources.fetch import FetchTimeout

        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                dest = target_path(landing_root, row.target_day, row.name)
                try:
                    expected = getattr(row, "listed_bytes", None)
                    size = _copy_one(fetcher, row.uri, dest, None if pd.isna(expected) else int(expected))
                    out.append((row.target_day, row.source_day, row.name, size, "success", None))
                except (FetchTimeout, TimeoutError) as exc:
                    out.append((row.target_day, row.source_day, row.name, None, "timeout", str(exc) or "timeout"))
                except Exception as exc:
                    out.append((row.target_day, row.source_day, row.name, None, "failed", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(
                out, columns=["target_day", "source_day", "name", "size_bytes", "status", "error"]
            ).astype({"size_bytes": "Int64"})

    return run


def copy_files(
    manifest: DataFrame,
    landing_root: str,
    fetcher,
    status_path: str,
    concurrency: int = 10,
) -> DataFrame:
    """Copy every manifest file and return the statuses written to ``status_path``.

    ``concurrency`` is the number of partitions. Each task copies one file
    at a time, so at most ``concurrency`` files, and therefore days, are in
    flight; files are spread by (day, name), so a day holding most of the
    files is copied by every task instead of one. A failed or timed-out
    file gets its status and the others carry on. A manifest with
    ``listed_bytes`` makes a copy of another size fail, which keeps the file
    that was there.
    """
    if concurrency < 1:
        raise ValueError("concurrency must be >= 1")
    spark = manifest.sparkSession
    ship_package(spark)
    statuses = manifest.repartition(concurrency, "target_day", "name").mapInPandas(
        _copy_partition(landing_root, fetcher), STATUS_SCHEMA
    )
    statuses.write.mode("overwrite").parquet(status_path)
    return spark.read.parquet(status_path)


def land_days(
    spark: SparkSession,
    listing: DataFrame,
    days: DataFrame,
    landing_root: str,
    fetcher,
    status_path: str,
    concurrency: int = 10,
) -> DataFrame:
    return copy_files(build_manifest(days, listing), landing_root, fetcher, status_path, concurrency)


def land_day(spark, listing, day, landing_root, fetcher, status_path, concurrency: int = 10) -> DataFrame:
    """Land one day: its listed .parquet files go to ``YYYY/MM/DD`` of the
    same day, up to ``concurrency`` at a time. A day without listing entries
    gives no rows."""
    d, _ = validate_window(day, day)
    return land_days(spark, listing, plan_days(spark, d, d), landing_root, fetcher, status_path, concurrency)


def land_range(
    spark, listing, start, end, landing_root, fetcher, status_path, concurrency: int = 10
) -> DataFrame:
    """Backfill start..end, each day under itself; days without a source
    folder give no rows and do not stop the others."""
    return land_days(
        spark, listing, plan_days(spark, start, end), landing_root, fetcher, status_path, concurrency
    )


def land_range_shifted(
    spark,
    listing,
    start,
    end,
    year_offset: int,
    landing_root,
    fetcher,
    status_path,
    concurrency: int = 10,
    label: str = "requested",
) -> DataFrame:
    """Replay history: the source days ``year_offset`` years before the
    requested range, filed under the requested dates (or, with
    ``label='source'``, under the source dates)."""
    return land_days(
        spark,
        listing,
        plan_days(spark, start, end, year_offset, label),
        landing_root,
        fetcher,
        status_path,
        concurrency,
    )


def landing_summary(statuses: DataFrame, days: DataFrame) -> DataFrame:
    """Report of one landing call: per requested day, 1 processed day and
    the distinct files landed; then a total row (target_day null). Days
    without files count as processed with zero files."""
    landed = (
        statuses.where(F.col("status") == "success")
        .groupBy("target_day")
        .agg(F.count_distinct("name").alias("_files"))
    )
    per_day = days.select("target_day").distinct().join(landed, "target_day", "left").select(
        "target_day",
        F.lit(1).cast("long").alias("days_processed"),
        F.coalesce("_files", F.lit(0)).cast("long").alias("files_landed"),
    )
    total = per_day.agg(
        F.lit(None).cast("date").alias("target_day"),
        F.count(F.lit(1)).cast("long").alias("days_processed"),
        F.coalesce(F.sum("files_landed"), F.lit(0)).cast("long").alias("files_landed"),
    )
    return per_day.unionByName(total)


def resume_runs(
    spark: SparkSession,
    runs: DataFrame,
    listing: DataFrame,
    copy_log: DataFrame,
    landing_root: str,
    fetcher,
    status_path: str,
    concurrency: int = 10,
) -> DataFrame:
    """Restart landing after a stop: copy only the files of each run's
    requested days that no run has landed yet, and return their statuses.

    Files already landed are not touched. After these statuses join the
    copy log, a second restart finds nothing to copy.
    """
    pending = pending_files(expand_run_days(runs), listing, copy_log).join(runs.select("run_id", "requested_at"), "run_id")
    first = F.min_by(F.struct("source_day", "uri"), F.struct("requested_at", "run_id"))  # if runs want different files
    manifest = pending.groupBy("target_day", "name").agg(first.alias("f")).select("target_day", "f.source_day", "name", "f.uri")
    return copy_files(manifest, landing_root, fetcher, status_path, concurrency)


def repair_landing(
    spark: SparkSession,
    listing: DataFrame,
    copy_log: DataFrame,
    landing_root: str,
    fetcher,
    status_path: str,
    concurrency: int = 10,
) -> DataFrame:
    """Copy landed files again whose size differs from the listed one; return the statuses.

    A new copy replaces the old file only if it has the listed size. Other
    files are not touched. Once these statuses are in the copy log, a second
    run finds nothing to repair.
    """
    addresses = latest_listing(parquet_entries(listing)).select("source_day", "name", "uri")
    manifest = damaged_files(listing, copy_log).join(addresses, ["source_day", "name"])
    return copy_files(manifest, landing_root, fetcher, status_path, concurrency)


def as_attempts(statuses: DataFrame, copy_log: DataFrame, run_id: int) -> DataFrame:
    """Copy statuses as rows of the copy log, numbered after its attempts."""
    last = copy_log.agg(F.coalesce(F.max("attempt_id"), F.lit(0))).first()[0]
    now = F.current_timestamp().cast("timestamp_ntz")
    rows = statuses.withColumns(
        {
            "attempt_id": F.monotonically_increasing_id() + last + 1,
            "run_id": F.lit(run_id).cast("long"),
            "started_at": now,
            "finished_at": now,
        }
    )
    return rows.select(*(F.col(f.name).cast(f.dataType) for f in copy_log.schema))

"""Listings of source day folders: what a landing run copies from.

A remote source is asked folder by folder and page by page, in tasks
(:func:`list_remote_days`). A source tree laid out as ``year=Y/month=M/day=D``
on a file system is listed by a Spark scan of file metadata (``binaryFile`` with only the
path, length and modification time selected, so no file body is read). Both
produce the same columns as a listing table (``source_day, name, uri,
size_bytes, listed_at``) and feed :func:`tripyard.plans.ingest.land_days`.
Spark's file listing skips names starting with ``_`` or ``.``, so markers
such as ``_SUCCESS`` never appear; only ``.parquet`` names are copied anyway.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.timekeys import date_range_days, validate_window
from tripyard.session import ship_package


def source_folder(root: str, day) -> str:
    """Source folder of a day: ``<root>/year=Y/month=M/day=D``, unpadded."""
    return f"{root.rstrip('/')}/year={day.year}/month={day.month}/day={day.day}"


def _existing_source_folders(spark: SparkSession, root: str, days) -> set[str]:
    """Existing day folders, with one listing per month folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    base = root.rstrip("/")
    found: set[str] = set()
    for year, month in sorted({(d.year, d.month) for d in days}):
        pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/year={year}/month={month}/*")
        for status in pattern.getFileSystem(conf).globStatus(pattern) or []:
            if status.isDirectory():
                found.add(f"{base}/year={year}/month={month}/{status.getPath().getName()}")
    return found


def list_source_days(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Entries of the day folders start..end, one level deep; days whose
    folder does not exist are skipped."""
    s, e = validate_window(start, end)
    days = date_range_days(s, e)
    folders = [source_folder(root, d) for d in days]
    existing = _existing_source_folders(spark, root, days)
    present = [f for f in folders if f in existing]
    schema = "source_day date, name string, uri string, size_bytes bigint, listed_at timestamp_ntz"
    if not present:
        return spark.createDataFrame([], schema)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(present)
        .select("path", "length", "modificationTime")
    )
    parts = r"year=(\d+)/month=(\d+)/day=(\d+)/([^/]+)$"
    return files.select(
        F.make_date(
            F.regexp_extract("path", parts, 1).cast("int"),
            F.regexp_extract("path", parts, 2).cast("int"),
            F.regexp_extract("path", parts, 3).cast("int"),
        ).alias("source_day"),
        F.regexp_extract("path", parts, 4).alias("name"),
        F.col("path").alias("uri"),
        F.col("length").alias("size_bytes"),
        F.current_timestamp().cast("timestamp_ntz").alias("listed_at"),
    )


class JsonFolderLister:
    """Lists a folder through an HTTP address that answers with a JSON array per page.

    ``address`` holds ``{year}``, ``{month}``, ``{day}``, ``{page}`` (from 1)
    and ``{size}``. Entries have a name, a download_url and a size; the last
    page is the one with fewer than ``size`` entries.
    """

    def __init__(self, address: str, timeout: float = 30.0, headers: dict | None = None):
        self.address, self.timeout, self.headers = address, timeout, dict(headers or {})

    def page(self, day, token, size: int) -> tuple[list[tuple], int | None]:
        """(name, uri, size_bytes, listed_at) of one page's entries, and the next page's token; listed_at None is now."""
        number = token or 1
        url = self.address.format(year=day.year, month=day.month, day=day.day, page=number, size=size)
        with urllib.request.urlopen(urllib.request.Request(url, headers=self.headers), timeout=self.timeout) as answer:
            found = json.load(answer)
        entries = [(entry["name"], entry["download_url"], entry["size"], None) for entry in found]
        return entries, number + 1 if len(found) == size else None


def list_remote_days(
    spark: SparkSession, lister, start, end, path: str, page_size: int = 100, concurrency: int = 10
) -> tuple[DataFrame, DataFrame]:
    """List the day folders start..end; return their entries and the days that were skipped.

    ``lister`` is a small picklable object with the ``page`` method of
    :class:`JsonFolderLister`. At most ``concurrency`` days are listed at once.
    A day without a folder, or whose listing fails at any page, is skipped with
    its error and gives no entries. Results are stored in ``path``, so later
    actions don't ask the source again.
    """
    s, e = validate_window(start, end)
    ship_package(spark)
    entry = ["source_day", "name", "uri", "size_bytes", "listed_at", "error"]

    def list_days(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for days in batches:
            for day in days.source_day:
                rows, token, more = [], None, True
                try:
                    while more:
                        found, token = lister.page(day, token, page_size)
                        rows += [(day, *one, None) for one in found]
                        more = token is not None
                except Exception as error:
                    rows = [(day, None, None, None, None, f"{type(error).__name__}: {error}")]
                listed = pd.DataFrame(rows, columns=entry).astype({"size_bytes": "Int64"})
                yield listed.assign(listed_at=pd.to_datetime(listed.listed_at).fillna(pd.Timestamp.now()))

    days = spark.range((e - s).days + 1).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("source_day"))
    schema = "source_day date, name string, uri string, size_bytes long, listed_at timestamp_ntz, error string"
    days.repartition(concurrency, "source_day").mapInPandas(list_days, schema).write.parquet(path)
    listed = spark.read.parquet(path)
    return listed.where("error IS NULL").drop("error"), listed.where("error IS NOT NULL").select("source_day", "error")


def file_manifest(listing: DataFrame) -> DataFrame:
    """One entry per data file (name ending in ``.parquet``) of a day: the one listed last, of equals the largest, then
    the one with the smallest address."""
    latest = F.struct(F.col("listed_at"), F.col("size_bytes"))
    files = listing.where(F.col("name").endswith(".parquet")).groupBy("source_day", "name", "listed_at", "size_bytes")
    per_size = files.agg(F.min("uri").alias("uri"))
    chosen = F.max_by(F.struct("uri", "size_bytes"), latest).alias("_entry")
    return per_size.groupBy("source_day", "name").agg(chosen).select("source_day", "name", "_entry.uri", "_entry.size_bytes")

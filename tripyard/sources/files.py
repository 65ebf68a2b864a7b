"""File and catalog readers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.functions.timekeys import date_range_days, shift_years_py, validate_window


def day_folder(root: str, day: dt.date) -> str:
    """Landing-area folder of a day: ``<root>/YYYY/MM/DD`` (zero-padded)."""
    return f"{root.rstrip('/')}/{day:%Y/%m/%d}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of the path's scheme."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def existing_day_folders(spark: SparkSession, root: str, days: list[dt.date]) -> set[str]:
    """The day folders of ``days`` that exist under ``root``.

    One listing per month (``<root>/YYYY/MM/*``) instead of one call per day,
    so a long backfill window costs few object-store requests.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found: set[str] = set()
    for month in sorted({(d.year, d.month) for d in days}):
        pattern = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{month[0]:04d}/{month[1]:02d}/*")
        statuses = pattern.getFileSystem(conf).globStatus(pattern)
        for status in statuses or []:
            if status.isDirectory():
                name = status.getPath().getName()
                found.add(f"{root.rstrip('/')}/{month[0]:04d}/{month[1]:02d}/{name}")
    wanted = {day_folder(root, d) for d in days}
    return wanted & found


def read_day_range(
    spark: SparkSession,
    root: str,
    start,
    end,
    year_offset: int = 0,
    on_missing: str = "error",
    schema: StructType | None = None,
    check_schema: bool = False,
) -> DataFrame:
    """Read the landed day folders of an inclusive window as one frame.

    Both bounds move back ``year_offset`` calendar years (29 February becomes
    28 February) and one folder per day in between is read, recursively.
    Rows are chosen by folder, never by their timestamps. A missing folder is
    an error unless ``on_missing="skip"``. The folder list is one path per
    day, so Spark lists and splits all files of the window in one scan.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    s, e = validate_window(start, end)
    if year_offset < 0:
        raise ValueError("year_offset must be >= 0")
    s, e = shift_years_py(s, year_offset), shift_years_py(e, year_offset)
    days = date_range_days(s, e)
    paths = [day_folder(root, d) for d in days]
    existing = existing_day_folders(spark, root, days)
    present = [p for p in paths if p in existing]
    missing = sorted(set(paths) - set(present))
    if missing and on_missing == "error":
        raise FileNotFoundError(f"{len(missing)} day folder(s) missing, first {missing[0]}")
    reader = spark.read.option("recursiveFileLookup", "true")
    if check_schema and present:
        _check_same_schema(spark, present)
    if schema is not None:
        reader = reader.schema(schema)
    if not present:
        if schema is None:
            raise FileNotFoundError(f"no day folder of {s}..{e} exists under {root}")
        return spark.createDataFrame([], schema)
    return reader.parquet(*present)


def _check_same_schema(spark: SparkSession, folders: list[str]) -> None:
    first = None
    for folder in folders:
        fields = {
            f.name.lower(): f.dataType.simpleString()
            for f in spark.read.option("recursiveFileLookup", "true").parquet(folder).schema.fields
        }
        if first is None:
            first = (folder, fields)
            continue
        changed = sorted(
            f"{name}: {first[1][name]} -> {kind}"
            for name, kind in fields.items()
            if name in first[1] and first[1][name] != kind
        )
        if changed:
            raise ValueError(f"column types of {folder} differ from {first[0]}: {', '.join(changed)}")


def read_csv_typed(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Headered delimited text with inferred column types, any file extension.

    White space and case are kept; an empty field is null. Fields that hold
    line breaks need ``multi_line``, with which each file is read by one task.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("sep", sep)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_raw(spark: SparkSession, path: str, sep: str = ",", multi_line: bool = False) -> DataFrame:
    """Headered CSV with every column kept as text; ``multi_line`` as in :func:`read_csv_typed`."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by (qualified) name."""
    return spark.table(name)


def generate_range(spark: SparkSession, n: int) -> DataFrame:
    """``id`` from 0 to n-1, generated in parallel partitions."""
    return spark.range(n).withColumn("id", F.col("id").cast("long"))

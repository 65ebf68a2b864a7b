"""Read day folders whose Parquet files differ in columns, types or letter case of names."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.plans.star import with_file_position, with_lineage
from tripyard.session import ship_package
from tripyard.sinks.versions import merged_schema
from tripyard.sources.fetch import open_location
from tripyard.sources.files import day_folder, existing_day_folders


def _layouts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per file its folder and its columns with types, read from the footer."""
    import pyarrow.parquet as pq

    for files in batches:
        layouts = []
        for path in files.path:
            filesystem, place = open_location(path)
            with filesystem.open_input_file(place) as file:
                layouts.append(";".join(sorted(f"{field.name}:{field.type}" for field in pq.read_schema(file))))
        yield pd.DataFrame({"folder": files.path.str.rsplit("/", n=1).str[0], "path": files.path, "layout": layouts})


def _paths_by_layout(spark: SparkSession, folders: list[str]) -> list[tuple[str, list[str]]]:
    """For each layout a file that has it, and the paths to read together.

    Those are whole folders where all files are alike, and single files
    elsewhere. Empty files are left out.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders).where("length > 0").select("path")
    tasks = spark.sparkContext.defaultParallelism * 4
    footers = files.repartition(tasks).mapInPandas(_layouts, "folder string, path string, layout string").persist()
    try:
        uniform = footers.groupBy("folder").agg(
            F.min("layout").alias("layout"), F.min("path").alias("file"), F.count_distinct("layout").alias("n")
        )
        whole = uniform.where("n = 1").select("layout", "file", F.col("folder").alias("path"))
        single = footers.join(uniform.where("n > 1").select("folder"), "folder").select("layout", F.col("path").alias("file"), "path")
        grouped: dict[str, tuple[str, list[str]]] = {}
        for row in whole.union(single).orderBy("layout", "path").collect():  # one row per folder, more only where files differ
            grouped.setdefault(row.layout, (row.file, []))[1].append(row.path)
        return list(grouped.values())
    finally:
        footers.unpersist()


def reconcile(frames: list[tuple[str, DataFrame]]) -> DataFrame:
    """Union of frames, each named by a file of it: names in lower case, integers widened, missing columns null.

    A type that can't hold another's values is an error that names the file
    and the column.
    """
    merged = StructType()
    for path, frame in frames:
        try:
            merged, _ = merged_schema(merged, frame.schema)
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error
    columns = lambda frame: [
        (F.col(f.name) if f.name in frame.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in merged
    ]
    return reduce(DataFrame.union, (frame.select(*columns(frame)) for _, frame in frames))


def read_drifted_days(spark: SparkSession, root: str, days: list[dt.date], on_missing: str = "error") -> DataFrame:
    """All rows of the day folders, with their file positions and lineage.

    Footers are read in parallel tasks; files of one layout are scanned
    together, so there are as many scans as layouts. A column that a file
    lacks is null in its rows.
    """
    existing = existing_day_folders(spark, root, days)
    missing = sorted({day_folder(root, day) for day in days} - existing)
    if missing and on_missing == "error" or not existing:
        raise FileNotFoundError(f"{len(missing)} day folder(s) missing, first {missing[0]}")
    frames = []
    for file, paths in _paths_by_layout(spark, sorted(existing)):
        scan = spark.read.option("recursiveFileLookup", "true").parquet(*paths)
        placed = with_file_position(with_lineage(scan))
        if len({name.lower() for name in placed.columns}) < len(placed.columns):
            raise ValueError(f"{file}: column names differ in letter case alone")
        frames.append((file, placed.toDF(*(name.lower() for name in placed.columns))))
    if not frames:
        raise FileNotFoundError(f"the day folders under {root} hold no rows")
    return reconcile(frames)

"""Catalog table lifecycle.

Tables default to Parquet in the session catalog; ``fmt`` selects another
provider (for example ``iceberg`` when its catalog is configured). Writes go
through ``insertInto`` after selecting the table's column order, because
``insertInto`` matches columns by position.
"""

from __future__ import annotations

import contextlib
import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"


def quote_name(name: str) -> str:
    """Quote every part of a dotted identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create ``namespace`` (``catalog.ns`` or bare ``ns``) if absent."""
    sql = f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def ensure_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> bool:
    """Create an empty table with ``df``'s schema if absent; True if created."""
    if spark.catalog.tableExists(table):
        return False
    writer = df.limit(0).write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return True


def _in_table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    cols = spark.table(table).columns
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"frame lacks columns of {table}: {missing}")
    return df.select(*cols)


@contextlib.contextmanager
def _partition_mode(spark: SparkSession, mode: str):
    previous = spark.conf.get(PARTITION_MODE_CONF, "static")
    spark.conf.set(PARTITION_MODE_CONF, mode)
    try:
        yield
    finally:
        spark.conf.set(PARTITION_MODE_CONF, previous)


def append_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append rows as they are, without deduplicating."""
    _in_table_order(spark, df, table).write.insertInto(table)


def overwrite_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace every row of the table, all partitions included."""
    with _partition_mode(spark, "static"):
        _in_table_order(spark, df, table).write.insertInto(table, overwrite=True)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    partition_col: str,
    days: list[dt.date],
    source: DataFrame | None = None,
) -> None:
    """Replace exactly the partitions ``days`` of ``table`` in one write.

    Dynamic partition overwrite rewrites the partitions present in ``df`` and
    leaves every other partition alone; partitions of ``days`` that ``df``
    has no rows for are dropped so that no stale rows of a reloaded day stay.
    ``source`` is a cheaper frame with the same partition values (the raw
    scan ``df`` was derived from), used to find the days present.
    """
    ordered = _in_table_order(spark, df, table)
    with _partition_mode(spark, "dynamic"):
        ordered.write.insertInto(table, overwrite=True)
    present = {
        r[0]
        for r in (source if source is not None else ordered)
        .select(partition_col)
        .where(F.col(partition_col).isin(list(days)))
        .distinct()
        .collect()
    }
    for day in days:
        if day not in present:
            _drop_day(spark, table, partition_col, day)


def _drop_day(spark: SparkSession, table: str, partition_col: str, day: dt.date) -> None:
    """Remove one day's partition; tables of catalogs without Hive-style
    partitions (for example Iceberg) delete its rows instead."""
    literal = f"DATE'{day.isoformat()}'"
    try:
        spark.sql(
            f"ALTER TABLE {quote_name(table)} DROP IF EXISTS PARTITION ({quote_name(partition_col)} = {literal})"
        )
    except AnalysisException:
        spark.sql(f"DELETE FROM {quote_name(table)} WHERE {quote_name(partition_col)} = {literal}")


def recreate_table(spark: SparkSession, df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Drop the table if present and create it from ``df``, schema included."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(table)}")
    df.write.format(fmt).saveAsTable(table)


def write_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    mode: str = "append",
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    days: list[dt.date] | None = None,
    source: DataFrame | None = None,
) -> None:
    """Create the table if absent, then append, overwrite or replace days."""
    ensure_table(spark, df, table, fmt=fmt, partition_by=partition_by)
    if mode == "append":
        append_table(spark, df, table)
    elif mode == "overwrite":
        overwrite_table(spark, df, table)
    elif mode == "replace_days":
        if not partition_by or days is None:
            raise ValueError("replace_days needs a partition column and the days")
        replace_partitions(spark, df, table, partition_by[0], days, source)
    else:
        raise ValueError(f"unknown write mode {mode!r}")

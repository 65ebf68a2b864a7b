"""Idempotent per-batch sink and start-up settings shared by the streaming jobs."""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_folder(sink_path: str, batch_id: int) -> str:
    return f"{sink_path.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, sink_path: str, batch_id: int) -> None:
    """Write one micro-batch under its own folder, replacing a partial
    earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(sink_path, batch_id))


def read_batches(spark: SparkSession, sink_path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(sink_path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key (update-mode results)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", BATCH_COL)


@contextlib.contextmanager
def started_with(spark: SparkSession, key: str, value: str):
    """Start queries with a session setting of their own; a query keeps the settings of its start."""
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextlib.contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start a stateful query with ``partitions`` state partitions.

    A streaming query fixes its shuffle (state) partitions at its first
    start and keeps them in its checkpoint; the session setting is changed
    only while the query starts.
    """
    if partitions is None:
        yield
        return
    with started_with(spark, "spark.sql.shuffle.partitions", str(partitions)):
        yield

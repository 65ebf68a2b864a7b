"""Access to the raw tables of the lakehouse, one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "trip_records",
    "taxi_zones",
    "source_files",
    "copy_log",
    "run_requests",
    "books",
)


def read_source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; columns are pruned and filters
    pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class SourceTables:
    """Lazy accessor: ``SourceTables(spark, d).trip_records`` is a DataFrame."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source_table(self.spark, self.tables_dir, name)

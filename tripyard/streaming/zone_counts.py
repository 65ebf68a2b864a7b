"""Streaming pickups per zone in 15-minute event-time windows.

A row counts only if its pickup lies in [folder day - 4 days, folder day +
2 days); that rule is a per-row filter, so the result does not depend on
how folders are grouped into micro-batches. Event time is the pickup's wall clock read as UTC (watermarks need an
instant), so windows align to midnight whatever the session time zone. The watermark trails the
latest pickup by the 4 days of allowed lateness plus the 2 days a pickup
may lead its folder, so with folders arriving in day order no admitted row
is ever late, while state for windows older than that is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripyard.functions.timekeys import ntz_as_utc_instant, utc_instant_as_ntz
from tripyard.streaming.batches import latest_per_key, read_batches, state_partitions, write_batch

PICKUP = "tpep_pickup_datetime"
LATE_DAYS = 4
EARLY_DAYS = 2
WINDOW = "15 minutes"


def admitted(trips: DataFrame) -> DataFrame:
    """Rows whose pickup is at most 4 days before and under 2 days after
    00:00 of their folder day."""
    day_start = F.to_timestamp_ntz(F.date_format("source_day", "yyyy-MM-dd"))
    return trips.where(
        (F.col(PICKUP) >= day_start - F.expr(f"INTERVAL {LATE_DAYS} DAYS"))
        & (F.col(PICKUP) < day_start + F.expr(f"INTERVAL {EARLY_DAYS} DAYS"))
    )


def start_zone_counts(
    spark: SparkSession,
    landing_root: str,
    schema: StructType,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    files = spark.readStream.schema(schema).parquet(f"{landing_root.rstrip('/')}/*/*/*/")
    counts = (
        admitted(files.select("source_day", PICKUP, "pulocationid"))
        .withColumn("_event", ntz_as_utc_instant(PICKUP))
        .withWatermark("_event", f"{LATE_DAYS + EARLY_DAYS} days")
        .groupBy(F.window("_event", WINDOW).alias("w"), "pulocationid")
        .agg(F.count(F.lit(1)).alias("pickups"))
        .select(
            "pulocationid",
            utc_instant_as_ntz("w.start").alias("window_start"),
            utc_instant_as_ntz("w.end").alias("window_end"),
            "pickups",
        )
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, sink_path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_partitions(spark, partitions):
        return writer.start()


def zone_counts_result(spark: SparkSession, sink_path: str) -> DataFrame:
    """Final counts: the latest updated value of every (zone, window)."""
    return latest_per_key(read_batches(spark, sink_path), ["pulocationid", "window_start"]).select(
        "pulocationid", "window_start", "window_end", F.col("pickups").cast("long").alias("pickups")
    )

"""Follow the copy log as a stream: files landed, failed attempts and the
last success per landing day.

Attempts logged twice are dropped by a streaming deduplication on
``attempt_id``, whose state lives in the checkpoint (RocksDB when the
session is configured for it). Deduplicated attempts are then aggregated
per (landing day, file name) in update mode; the per-day report rolls those
up, so distinct files are counted exactly without keeping name lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripyard.streaming.batches import latest_per_key, read_batches, state_partitions, write_batch


def start_copy_monitor(
    spark: SparkSession,
    log_root: str,
    schema: StructType,
    sink_path: str,
    checkpoint: str,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    log = spark.readStream.schema(schema).parquet(log_root)
    success = F.col("status") == "success"
    per_file = (
        log.dropDuplicates(["attempt_id"])
        .groupBy("target_day", "name")
        .agg(
            F.max(success.cast("int")).alias("landed"),
            F.sum((~success).cast("long")).alias("failed_attempts"),
            F.max(F.when(success, F.col("finished_at"))).alias("last_success_at"),
        )
    )
    writer = (
        per_file.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, sink_path, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with state_partitions(spark, partitions):
        return writer.start()


def copy_monitor_result(spark: SparkSession, sink_path: str) -> DataFrame:
    per_file = latest_per_key(read_batches(spark, sink_path), ["target_day", "name"])
    return per_file.groupBy("target_day").agg(
        F.sum("landed").cast("long").alias("files_landed"),
        F.sum("failed_attempts").cast("long").alias("failed_attempts"),
        F.max("last_success_at").alias("last_success_at"),
    )

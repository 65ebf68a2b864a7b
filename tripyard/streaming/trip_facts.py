"""Continuous fact load: trip files arriving in ``YYYY/MM/DD`` folders.

The stream follows the arriving files, tracked by its checkpoint; each is read
in exactly one batch, with a declared schema (no inference). Each micro-batch is appended to the same
fact table as the batch loads, in one step that carries the batch's number;
a batch that runs again after a stop finds its number and adds nothing. A day
whose files arrive over several batches continues after the ids it has.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripyard.plans.loads import FOLDER_DAY, stage_trip_facts
from tripyard.sinks import versions
from tripyard.streaming.batches import started_with

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_trip_fact_stream(
    spark: SparkSession,
    landing_root: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from ``landing_root/YYYY/MM/DD/*.parquet`` into the fact table.

    With ``available_now`` it processes what has arrived and stops; otherwise
    it keeps running. Only the days of a batch are read from the table.
    """
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(f"{landing_root.rstrip('/')}/*/*/*/").select("path")  # contents are not read here

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", row.path) for row in batch.collect()]  # names, not patterns
        trips = batch.sparkSession.read.schema(schema).parquet(*paths)
        add_batch(trips, table, f"batch {batch_id} of {checkpoint}")

    writer = files.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    # by default, each arrived file would be looked up by a task of its own
    with started_with(spark, LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism)):
        return writer.start()


def add_batch(batch: DataFrame, table: str, note: str) -> None:
    """Append the facts of landed files once, however often it is called with the same note."""
    spark = batch.sparkSession
    if not versions.has_note(spark, table, note):
        staged = stage_trip_facts(spark, batch, table, after_stored=True)
        versions.commit(spark, table, staged, FOLDER_DAY, "append", note=note)

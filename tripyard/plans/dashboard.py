"""A stored summary for dashboards, kept current load by load."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.lookup import bounded_broadcast
from tripyard.plans.star import PICKUP
from tripyard.sinks import versions

SUMMARY_DAY = "pickup_date"


def summarise_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date, pickup borough (null for unknown zones) and payment type."""
    boroughs = bounded_broadcast(zones.select(F.col("locationid").alias("_zone"), F.col("borough").alias("pickup_borough")))
    return (
        trips.join(boroughs, F.col("pulocationid") == F.col("_zone"), "left")
        .groupBy(F.to_date(PICKUP).alias(SUMMARY_DAY), "pickup_borough", "payment_type")
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )


def on_dates(column: str, dates: list[dt.date]) -> Column:
    """Whether a timestamp lies on one of some dates: one range per run of dates, which file statistics can rule out."""
    ranges: list[list[dt.date]] = []
    for day in sorted(dates):
        if ranges and day == ranges[-1][1]:
            ranges[-1][1] += dt.timedelta(days=1)
        else:
            ranges.append([day, day + dt.timedelta(days=1)])
    midnight = lambda day: F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    return reduce(or_, ((F.col(column) >= midnight(first)) & (F.col(column) < midnight(end)) for first, end in ranges), F.lit(False))


def _touched_dates(spark: SparkSession, parts: set[versions.Part]) -> list[dt.date]:
    """Pickup dates of the rows that some loads wrote."""
    dates: set[dt.date] = set()
    for fmt in {part.fmt for part in parts}:
        rows = spark.read.format(fmt).load([part.folder for part in parts if part.fmt == fmt])
        dates.update(row[0] for row in rows.select(F.to_date(PICKUP)).distinct().collect() if row[0])
    return sorted(dates)


def refresh_summary(spark: SparkSession, facts: str, zones: DataFrame, summary: str) -> DataFrame:
    """Bring the stored summary up to the fact table's current version and return it.

    The summary remembers the version it was made from. Folders that joined or
    left the fact table since then tell which pickup dates may differ; only
    those are summed again, from all their facts, and replaced in one step. So
    a missed or repeated refresh does no harm, and a date or group whose last
    row is gone disappears. Trips without a pickup time are left out.
    """
    version = versions.current_version(spark, facts)
    earlier = versions.ledger(spark, summary)
    seen = earlier[-1].note if earlier else None
    if version != seen:
        now, before = (set(versions.live_parts(versions.ledger(spark, facts, v))) if v else set() for v in (version, seen))
        dates = _touched_dates(spark, now ^ before)
        rows = summarise_trips(spark.table(facts).where(on_dates(PICKUP, dates)), zones).repartition(SUMMARY_DAY)
        staged = versions.stage(spark, summary, rows, SUMMARY_DAY)
        versions.commit(spark, summary, staged, SUMMARY_DAY, days=dates, note=version)
    return spark.table(summary).select(SUMMARY_DAY, "pickup_borough", "payment_type", "trips", "revenue")

"""The zone lookup through time, so that old trips keep the labels of their day."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.lookup import bounded_broadcast
from tripyard.plans.star import PICKUP
from tripyard.sinks import versions

ZONE_COLUMNS = ["locationid", "borough", "zone", "service_zone"]
FROM, TO = "valid_from", "valid_to"


def load_zone_history(spark: SparkSession, zones: DataFrame, day: dt.date, history: str) -> DataFrame:
    """Bring the history table up to the lookup file of ``day`` and return it.

    Each row is a version of a zone, valid from ``valid_from`` until before
    ``valid_to``, which is null while the version holds. A zone that changed
    or is absent from the file has its version closed; a changed, new or
    returning zone gets a new one. Nulls equal nulls, and case and spaces
    matter. All of it is published in one step.

    Loading the latest file again changes nothing, and loading another file
    for the same day corrects it. A file older than the latest is an error, as
    is one that describes a zone twice, differently. Rows without an id are
    left out.
    """
    known = versions.ledger(spark, history)
    latest = max((part.day for part in known if not part.undone), default=None)  # each load marks its own day
    if latest and day < latest:
        raise ValueError(f"the zones of {latest} are loaded already; {day} is older")
    new = zones.select(*ZONE_COLUMNS).where("locationid IS NOT NULL").distinct()
    twice = new.groupBy("locationid").count().where("count > 1").first()
    if twice:
        raise ValueError(f"the zones of {day} describe zone {twice.locationid} in several ways")

    on_day = F.lit(day)
    new = new.select("*", on_day.alias(FROM), F.lit(None).cast("date").alias(TO))
    if not known:
        stored = new.limit(0)
        after = new
    else:
        stored = spark.table(history).select(*ZONE_COLUMNS, FROM, TO)
        # as it was before this day, so that a day can be loaded again
        before = stored.where(F.col(FROM) < on_day).withColumn(TO, F.when(F.col(TO) < on_day, F.col(TO)))
        same = reduce(and_, (F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in ZONE_COLUMNS))
        open_now = before.where(f"{TO} IS NULL")
        kept = open_now.alias("old").join(new.alias("new"), same, "left_semi")
        closed = open_now.alias("old").join(new.alias("new"), same, "left_anti").withColumn(TO, on_day)
        started = new.alias("new").join(open_now.alias("old"), same, "left_anti")
        after = before.where(f"{TO} IS NOT NULL").union(kept).union(closed).union(started)
    changed = after.exceptAll(stored).union(stored.exceptAll(after)).select(FROM).distinct()
    days = {row[0] for row in changed.collect()}  # of lookup files
    if days or day != latest:
        days.add(day)
        staged = versions.stage(spark, history, after.where(F.col(FROM).isin(days)), FROM)
        versions.commit(spark, history, staged, FROM, days=sorted(days))
    return spark.table(history).select(*ZONE_COLUMNS, FROM, TO)


def at_time(trip_day: str) -> F.Column:
    """Whether a zone's version held on a trip's date."""
    return (F.col(trip_day) >= F.col(FROM)) & (F.col(TO).isNull() | (F.col(trip_day) < F.col(TO)))


def trips_by_zone_version(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Each version of a zone with the trips picked up there while it held.

    Trips are counted per zone and date before they meet the versions.
    """
    daily = trips.groupBy(F.col("pulocationid").alias("_zone"), F.to_date(PICKUP).alias("_day")).agg(F.count("*").alias("_trips"))
    spans = bounded_broadcast(history.select("locationid", FROM, TO))
    counted = (
        daily.join(spans, (F.col("_zone") == F.col("locationid")) & at_time("_day"))
        .groupBy("locationid", FROM)
        .agg(F.sum("_trips").alias("trips"))
    )
    return history.join(counted, ["locationid", FROM], "left").select(
        *ZONE_COLUMNS, FROM, TO, F.coalesce("trips", F.lit(0)).alias("trips")
    )

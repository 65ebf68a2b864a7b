"""Tables published version by version, and the fact jobs built on them, over small made-up loads."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tripyard.plans import loads
from tripyard.sources.files import day_folder
from tripyard.sources.tables import read_source_table

D = [dt.date(2032, 1, day) for day in range(1, 6)]


@pytest.fixture
def table(spark):
    return f"versions_{uuid.uuid4().hex[:8]}.things"


def ids(spark, table):
    return sorted((row.day.day, row.id) for row in spark.table(table).select("day", "id").collect())


def land(trips, root, days):
    for day in days:
        trips.where(F.col("source_day") == day).write.mode("append").parquet(day_folder(str(root), day))


def test_a_day_that_fails_its_check_keeps_its_earlier_rows(spark, sf0001, tmp_path, table):
    trips = read_source_table(spark, sf0001, "trip_records")
    zones = read_source_table(spark, sf0001, "taxi_zones")
    check = lambda root: loads.publish_checked_days(spark, str(root), table, zones, D[0], D[2], max_share=0.3).collect()
    land(trips, tmp_path / "good", D[:3])
    assert all(row.published for row in check(tmp_path / "good"))
    before = sorted(map(str, spark.table(table).collect()))
    # made-up fault: all amounts of the second day are negative
    amount = F.when(F.col("source_day") == D[1], -1.0).otherwise(F.col("total_amount"))
    land(trips.withColumn("total_amount", amount), tmp_path / "bad", D[:3])
    for _ in range(2):
        assert [row.published for row in check(tmp_path / "bad")] == [True, False, True]
        rows = spark.table(table).drop("load_no")
        assert rows.where(F.col("folder_day") == D[1]).agg(F.max("total_amount")).first()[0] > 0
        assert rows.count() == len(before)
        held = spark.table(f"{table}_held_back")
        assert [row[0] for row in held.select("folder_day").distinct().collect()] == [D[1]]
    check(tmp_path / "good")
    assert spark.table(f"{table}_held_back").count() == 0


def test_checking_days_reads_the_landed_files_twice(spark, sf0001, tmp_path, table, monkeypatch):
    """Once for the check and the trip ids, once for the facts."""
    land(read_source_table(spark, sf0001, "trip_records"), tmp_path / "good", D[:2])
    monkeypatch.setattr(loads, "folder_offsets", lambda df: pytest.fail("files were read again for their positions"))
    zones = read_source_table(spark, sf0001, "taxi_zones")
    found = loads.publish_checked_days(spark, str(tmp_path / "good"), table, zones, D[0], D[1], max_share=1.0).collect()
    facts = spark.table(table)
    assert {row.source_day: row["rows"] for row in found} == {r.folder_day: r["count"] for r in facts.groupBy("folder_day").count().collect()}
    assert facts.select("tripid").distinct().count() == facts.count()


def test_irreconcilable_files_are_named_and_load_nothing(spark, sf0001, tmp_path, table):
    trips = read_source_table(spark, sf0001, "trip_records")
    land(trips, tmp_path, D[:2])
    land(trips.withColumn("extra", F.lit("text")), tmp_path, [D[1]])
    with pytest.raises(ValueError, match=r"2032/01/0[12]/.*parquet: column extra"):
        loads.load_trip_facts(spark, str(tmp_path), table, D[0], D[1], reconcile=True)
    assert not spark.catalog.tableExists(table)


def test_ids_stay_unique_when_files_are_read_in_groups(spark, sf0001, tmp_path):
    from tripyard.plans.star import with_file_position, with_trip_ids

    read_source_table(spark, sf0001, "trip_records").repartition(9).write.parquet(str(tmp_path / "files"))
    placed = with_file_position(spark.read.parquet(str(tmp_path / "files")))
    one, many = (with_trip_ids(placed, files_at_once=n) for n in (100, 2))
    assert one.select("tripid").distinct().count() == one.count() == many.count()
    assert one.select("tripid").exceptAll(many.select("tripid")).count() == 0

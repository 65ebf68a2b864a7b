"""Column functions, readers and table lifecycle on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripyard.functions import cast_code, iso_weekday, minute_key, rate_description, shift_years, shift_years_py
from tripyard.functions.timekeys import seconds_between, truncate_ntz
from tripyard.operators.ranking import rank_desc_bounded
from tripyard.plans.ingest import plan_days
from tripyard.sinks import append_table, ensure_namespace, ensure_table, overwrite_table, recreate_table, replace_partitions
from tripyard.sources import read_day_range, read_source_table


def test_minute_key_ignores_session_time_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    df = spark.sql(
        "SELECT * FROM VALUES (timestamp_ntz'2024-03-07 09:05:59'), (timestamp_ntz'2024-03-10 02:30:00'), "
        "(CAST(NULL AS timestamp_ntz)) AS t(ts)"
    )
    got = [r.k for r in df.select(minute_key("ts").alias("k")).collect()]
    assert got == [202403070905, 202403100230, None]
    hours = [r.h for r in df.select(truncate_ntz("ts", "hour").alias("h")).collect()]
    assert hours[1] == dt.datetime(2024, 3, 10, 2, 0)


def test_durations_across_daylight_saving_change(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-03-10 01:55:00' AS a, timestamp_ntz'2024-03-10 03:05:00' AS b")
    assert df.select(seconds_between("a", "b")).first()[0] == 70 * 60


def test_cast_code_truncates_and_nulls_bad_values(spark):
    df = spark.createDataFrame([(1.9,), (-1.9,), (float("nan"),), (3e10,), (None,), (99.0,)], "c double")
    assert [r[0] for r in df.select(cast_code("c")).collect()] == [1, -1, None, None, None, 99]
    labels = [r[0] for r in df.select(rate_description("c")).collect()]
    assert labels == ["Standard rate", None, None, None, None, None]


def test_year_shift_and_day_lag(spark):
    df = spark.sql("SELECT DATE'2024-02-29' AS d, DATE'2026-03-01' AS r")
    row = df.select(shift_years("d", 2).alias("a"), F.date_sub("r", 731).alias("b")).first()
    assert row.a == dt.date(2022, 2, 28)
    assert row.b == dt.date(2024, 2, 29)
    assert shift_years_py(dt.date(2024, 2, 29), 2) == dt.date(2022, 2, 28)


def test_iso_weekday(spark):
    df = spark.sql("SELECT DATE'2024-12-30' AS monday, DATE'2024-12-29' AS sunday")
    row = df.select(iso_weekday("monday").alias("m"), iso_weekday("sunday").alias("s")).first()
    assert (row.m, row.s) == (1, 7)


def test_plan_days_rejects_reversed_range(spark):
    with pytest.raises(ValueError):
        plan_days(spark, "2024-01-03", "2024-01-01")
    assert plan_days(spark, "2024-01-01", "2024-01-03").count() == 3


def test_rank_with_ties_at_the_cut(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 3), ("e", 1)], "k string, n long")
    got = sorted((r.k, r.rank) for r in rank_desc_bounded(df, "n", 2).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2)]


def test_table_lifecycle(spark, tmp_path):
    ensure_namespace(spark, "lifecycle", str(tmp_path / "ns"))
    t = "lifecycle.t"
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    assert ensure_table(spark, df, t)
    assert not ensure_table(spark, df, t)
    append_table(spark, df, t)
    append_table(spark, df, t)
    assert spark.table(t).count() == 4
    overwrite_table(spark, df, t)
    assert spark.table(t).count() == 2
    recreate_table(spark, df.withColumn("w", F.lit(1.5)), t)
    assert spark.table(t).columns == ["id", "v", "w"]


def test_replace_partitions_keeps_other_days(spark, tmp_path):
    ensure_namespace(spark, "lifecycle2", str(tmp_path / "ns"))
    t = "lifecycle2.f"
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first = spark.createDataFrame([(1, d1), (2, d2), (3, d3)], "id long, day date")
    ensure_table(spark, first, t, partition_by=["day"])
    append_table(spark, first, t)
    again = spark.createDataFrame([(20, d2)], "id long, day date")
    replace_partitions(spark, again, t, "day", [d2, d3])
    assert sorted((r.id, r.day) for r in spark.table(t).collect()) == [(1, d1), (20, d2)]


def test_read_day_range_missing_folder(spark, tmp_path):
    root = tmp_path / "bronze"
    df = spark.createDataFrame([(1,)], "x long")
    for day in ("2024/01/29", "2024/01/30"):
        df.write.parquet(str(root / day))
    with pytest.raises(FileNotFoundError):
        read_day_range(spark, str(root), "2024-01-29", "2024-01-31")
    assert read_day_range(spark, str(root), "2024-01-29", "2024-01-31", on_missing="skip").count() == 2
    assert read_day_range(spark, str(root), "2026-01-29", "2026-01-30", year_offset=2).count() == 2
    with pytest.raises(ValueError):
        read_day_range(spark, str(root), "2024-01-31", "2024-01-29")


def test_day_paths(spark):
    days = plan_days(spark, "2026-03-07", "2026-03-07", 2)
    from tripyard.plans.ingest import with_day_paths

    row = with_day_paths(days, "https://host/trips/", "s3a://bronze/trips").first()
    assert row.source_dir == "https://host/trips/year=2024/month=3/day=7"
    assert row.target_dir == "s3a://bronze/trips/2026/03/07"


def test_fact_load_takes_lineage_from_paths(spark, sf001, tmp_path):
    from tripyard.plans import loads

    trips = read_source_table(spark, sf001, "trip_records").where("source_day = DATE'2032-01-05'")
    expected = trips.count()
    # files without lineage columns, as a source would deliver them
    trips.drop("source_day", "source_file").coalesce(1).write.parquet(str(tmp_path / "bronze" / "2032" / "01" / "05"))
    ensure_namespace(spark, "lineage", str(tmp_path / "ns"))
    got = loads.load_trip_facts(spark, str(tmp_path / "bronze"), "lineage.facttrip", "2032-01-05", "2032-01-05")
    rows = got.select("source_day", "source_file").distinct().collect()
    assert got.count() == expected
    assert len(rows) == 1 and rows[0].source_day == dt.date(2032, 1, 5) and rows[0].source_file.endswith(".parquet")


def test_plan_days_label(spark):
    rows = plan_days(spark, "2026-02-28", "2026-03-01", 2, label="source").orderBy("day_index").collect()
    assert [(r.target_day, r.source_day) for r in rows] == [
        (dt.date(2024, 2, 28), dt.date(2024, 2, 28)),
        (dt.date(2024, 2, 29), dt.date(2024, 2, 29)),
    ]
    with pytest.raises(ValueError):
        plan_days(spark, "2026-03-01", "2026-03-02", 2, label="other")


def test_read_day_range_reports_schema_drift(spark, tmp_path):
    root = tmp_path / "bronze"
    # made-up folders: the fare is a double on one day and a long on the next
    spark.createDataFrame([(1.5,)], "fare double").write.parquet(str(root / "2024/02/01"))
    spark.createDataFrame([(2,)], "fare long").write.parquet(str(root / "2024/02/02"))
    with pytest.raises(ValueError, match="fare: double -> bigint"):
        read_day_range(spark, str(root), "2024-02-01", "2024-02-02", check_schema=True)
    assert read_day_range(spark, str(root), "2024-02-01", "2024-02-01", check_schema=True).count() == 1


def test_checks_of_an_empty_trip_table(spark, sf0001, tmp_path):
    from tripyard.plans.quality import check_trips

    trips, zones = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("trip_records", "taxi_zones"))
    clean, quarantine = check_trips(spark, trips.where("false"), zones, str(tmp_path / "checked"))
    assert clean.columns == trips.columns and clean.count() == quarantine.count() == 0

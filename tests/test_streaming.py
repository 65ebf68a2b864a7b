"""Streaming jobs over small inputs built here, with a restart between arrivals."""

import datetime as dt

import pandas as pd

from tripyard.streaming import copy_monitor_result, start_copy_monitor

LOG_SCHEMA = (
    "attempt_id long, run_id long, target_day date, source_day date, name string, size_bytes long, "
    "status string, error string, started_at timestamp_ntz, finished_at timestamp_ntz"
)


def _log_rows():
    d1, d2 = dt.date(2034, 1, 1), dt.date(2034, 1, 2)
    t = dt.datetime(2034, 1, 5, 10, 0)
    # made-up copy attempts: a logged-twice success, a failure then a retry,
    # a timeout with no finish time, and a second day
    return [
        (1, 7, d1, d1, "a.parquet", 10, "success", None, t, t + dt.timedelta(seconds=5)),
        (1, 7, d1, d1, "a.parquet", 10, "success", None, t, t + dt.timedelta(seconds=5)),
        (2, 7, d1, d1, "b.parquet", None, "failed", "HTTP 502", t, t + dt.timedelta(seconds=2)),
        (3, 8, d1, d1, "b.parquet", 12, "success", None, t + dt.timedelta(hours=1), t + dt.timedelta(hours=1, seconds=9)),
        (4, 8, d2, d2, "c.parquet", None, "timeout", "read timed out", t, None),
        (5, 8, d2, d2, "d.parquet", 8, "success", None, t, None),
    ]


def test_copy_monitor_survives_restart(spark, tmp_path):
    rows = _log_rows()
    first, second = rows[:3], rows[3:] + rows[:1]  # the second part repeats a logged attempt
    log, sink, ckpt = tmp_path / "log", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for i, part in enumerate((first, second)):
        spark.createDataFrame(part, LOG_SCHEMA).write.parquet(str(log / f"part={i}"))
        query = start_copy_monitor(spark, str(log / "*"), spark.createDataFrame([], LOG_SCHEMA).schema, sink, ckpt, partitions=2)
        query.awaitTermination()
    got = {r.target_day: (r.files_landed, r.failed_attempts, r.last_success_at) for r in copy_monitor_result(spark, sink).collect()}

    brute = pd.DataFrame(rows, columns=[c.split()[0] for c in LOG_SCHEMA.split(", ")]).drop_duplicates("attempt_id")
    expected = {}
    for day, g in brute.groupby("target_day"):
        ok = g[g.status == "success"]
        last = ok.finished_at.dropna().max() if ok.finished_at.notna().any() else None
        expected[day] = (ok.name.nunique(), int((g.status != "success").sum()), last)
    assert set(got) == set(expected)
    for day, (landed, failed, last) in expected.items():
        assert got[day][:2] == (landed, failed)
        assert (got[day][2] is None and last is None) or got[day][2] == last.to_pydatetime()


def test_zone_counts_admit_late_rows_by_folder_rule(spark, tmp_path):
    from tripyard.streaming import start_zone_counts, zone_counts_result

    schema = "pulocationid long, tpep_pickup_datetime timestamp_ntz, source_day date"
    d = dt.datetime
    # made-up pickups: folder 2032-01-10 arrives first, then folder 2032-01-12
    first = [
        (1, d(2032, 1, 10, 8, 5), dt.date(2032, 1, 10)),
        (1, d(2032, 1, 10, 8, 14), dt.date(2032, 1, 10)),
        (2, d(2032, 1, 11, 23, 59), dt.date(2032, 1, 10)),  # early, under 2 days: counts
        (2, d(2032, 1, 12, 0, 0), dt.date(2032, 1, 10)),  # exactly 2 days early: dropped
    ]
    second = [
        (1, d(2032, 1, 8, 0, 0), dt.date(2032, 1, 12)),  # exactly 4 days late: counts
        (1, d(2032, 1, 7, 23, 59), dt.date(2032, 1, 12)),  # over 4 days late: dropped
        (3, d(2032, 1, 12, 9, 30), dt.date(2032, 1, 12)),
        (3, d(2032, 1, 12, 9, 30), dt.date(2032, 1, 12)),  # repeated row counts twice
    ]
    landing, sink, ckpt = tmp_path / "landing", str(tmp_path / "sink"), str(tmp_path / "ckpt")
    struct = spark.createDataFrame([], schema).schema
    for day, rows in (("2032/01/10", first), ("2032/01/12", second)):
        spark.createDataFrame(rows, schema).write.parquet(str(landing / day))
        start_zone_counts(spark, str(landing), struct, sink, ckpt, partitions=2).awaitTermination()
    got = {(r.pulocationid, r.window_start): (r.window_end, r.pickups) for r in zone_counts_result(spark, sink).collect()}
    q = dt.timedelta(minutes=15)
    expected = {
        (1, d(2032, 1, 10, 8, 0)): 2,
        (2, d(2032, 1, 11, 23, 45)): 1,
        (1, d(2032, 1, 8, 0, 0)): 1,
        (3, d(2032, 1, 12, 9, 30)): 2,
    }
    assert {k: v[1] for k, v in got.items()} == expected
    assert all(v[0] == k[1] + q for k, v in got.items())


def test_trip_fact_stream_keeps_ids_unique_when_a_day_spans_batches(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from tripyard.sources.tables import read_source_table
    from tripyard.streaming import start_trip_fact_stream
    from tripyard.streaming.trip_facts import add_batch

    trips = read_source_table(spark, sf001, "trip_records").where("source_day <= DATE'2032-01-02'")
    landing = tmp_path / "landing"
    # each day's rows split over two made-up files, so one file per batch splits the day
    for day in ("2032-01-01", "2032-01-02"):
        rows = trips.where(F.col("source_day") == day)
        folder = landing / day.replace("-", "/")
        for part in (0, 1):
            rows.where(F.pmod(F.xxhash64("tpep_pickup_datetime", "total_amount"), F.lit(2)) == part).coalesce(1).write.parquet(
                str(folder / f"p{part}")
            )
    # the stream reads the day folders' files directly, so move them up one level
    for day in ("2032-01-01", "2032-01-02"):
        folder = landing / day.replace("-", "/")
        for part in (0, 1):
            for f in (folder / f"p{part}").glob("*.parquet"):
                f.rename(folder / f"file{part}.parquet")
    query = start_trip_fact_stream(
        spark, str(landing), trips.schema, "stream_facts.facttrip", str(tmp_path / "ckpt"), max_files_per_trigger=1
    )
    query.awaitTermination()
    assert len(query.recentProgress) >= 4
    facts = spark.table("stream_facts.facttrip")
    assert facts.count() == trips.count()
    assert facts.select("tripid").distinct().count() == facts.count()
    add_batch(trips.limit(0), "stream_facts.facttrip", f"batch 0 of {tmp_path / 'ckpt'}")  # repeated after a stop
    assert spark.table("stream_facts.facttrip").count() == trips.count()

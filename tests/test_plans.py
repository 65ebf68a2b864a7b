"""Physical-plan properties that keep the jobs scalable."""

import pytest

from tripyard.plans import quality, star, trip_metrics, zone_metrics
from tripyard.sources.tables import read_source_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_folder_window_reaches_the_scan(spark, sf001):
    plan = plan_of(star.hourly_rate_summary(spark, sf001, "2032-01-01", "2032-01-07"))
    assert "PushedFilters: [IsNotNull(source_day), GreaterThanOrEqual(source_day,2032-01-01)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(trip_metrics.daily_kpis(spark, sf001))
    assert "ReadSchema: struct<trip_distance:double,fare_amount:double,total_amount:double,tpep_pickup_datetime" in plan or (
        "source_file" not in plan and "store_and_fwd_flag" not in plan
    )


@pytest.mark.parametrize(
    "fn",
    [
        zone_metrics.daily_borough_revenue,
        zone_metrics.borough_flow_matrix,
        zone_metrics.revenue_rollup,
        zone_metrics.airport_trips_daily,
        star.star_join,
        star.star_summary,
    ],
)
def test_lookups_are_broadcast_not_shuffled(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "fn",
    [
        trip_metrics.payment_mix_daily,
        trip_metrics.vendor_daily_share,
        trip_metrics.running_monthly_revenue,
        zone_metrics.zone_monthly_rank,
        zone_metrics.top_routes,
    ],
)
def test_windows_run_over_aggregates(spark, sf001, fn):
    # every Window sits above a final aggregation, never directly on trip rows
    plan = plan_of(fn(spark, sf001))
    for part in plan.split("Window [")[1:]:
        below = part.split("FileScan")[0]
        assert "HashAggregate" in below


def test_quality_rules_broadcast_zone_ids(spark, sf001):
    from tripyard.operators.lookup import bounded_broadcast

    trips = read_source_table(spark, sf001, "trip_records")
    ids = bounded_broadcast(read_source_table(spark, sf001, "taxi_zones").select("locationid").distinct())
    plan = plan_of(quality.quality_reasons(trips, ids))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_fact_transform_runs_no_python(spark, sf001):
    plan = plan_of(star.trip_fact(read_source_table(spark, sf001, "trip_records")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_fact_transform_does_not_shuffle_trip_rows(spark, sf001):
    plan = plan_of(star.trip_fact(read_source_table(spark, sf001, "trip_records")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    # the only exchanges build the per-file offsets, below the broadcast
    top = plan.split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in top


def test_fact_load_takes_folder_days_from_file_offsets(spark, sf001, tmp_path):
    trips = read_source_table(spark, sf001, "trip_records").limit(100)
    for day in ("2032/01/01", "2032/01/02"):
        trips.repartition(2).write.parquet(str(tmp_path / day))
    files = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path))
    placed = star.with_file_position(star.with_lineage(files))
    offsets = star.folder_offsets(placed)
    by_row = star.file_offsets(placed, "folder_day")
    assert sorted(offsets.select(*by_row.columns).collect()) == sorted(by_row.collect())
    facts = star.trip_fact(placed.drop("folder_day"), offsets=offsets, day_col="folder_day")
    expected = star.trip_fact(placed, day_col="folder_day")
    assert facts.exceptAll(expected).count() == 0 and facts.count() == 200
    assert "regexp_extract" not in plan_of(facts).split("BroadcastExchange")[0]


def test_spans_of_files_read_no_column(spark, sf001, tmp_path):
    read_source_table(spark, sf001, "trip_records").limit(10).write.parquet(str(tmp_path / "2032/01/01"))
    files = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path))
    plan = plan_of(star.folder_offsets(star.with_file_position(star.with_lineage(files))))
    assert "ReadSchema: struct<>" in plan

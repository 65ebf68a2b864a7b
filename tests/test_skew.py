"""Results stay exact when one pickup zone holds a third of all trips."""

import pytest
from conftest import check_against_sql
from pyspark.sql import functions as F

from tripyard.plans import quality, star, trip_metrics, zone_metrics
from tripyard.sources.tables import read_source_table


@pytest.fixture(scope="module")
def skewed(spark, sf001, tmp_path_factory):
    out = tmp_path_factory.mktemp("skewed")
    trips = read_source_table(spark, sf001, "trip_records")
    hot = trips.withColumn(
        "pulocationid", F.when(F.xxhash64("source_file", "tpep_pickup_datetime") % 3 == 0, F.lit(142)).otherwise(F.col("pulocationid"))
    )
    hot.write.parquet(str(out / "trip_records.parquet"))
    for name in ("taxi_zones", "source_files", "copy_log", "run_requests", "fact_loads", "books"):
        read_source_table(spark, sf001, name).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (zone_metrics.route_stats, zone_metrics.ROUTE_STATS_SQL),
        (zone_metrics.top_routes, zone_metrics.TOP_ROUTES_SQL),
        (zone_metrics.zone_monthly_rank, zone_metrics.ZONE_MONTHLY_RANK_SQL),
        (zone_metrics.revenue_rollup, zone_metrics.REVENUE_ROLLUP_SQL),
        (trip_metrics.zone_demand_change, trip_metrics.ZONE_DEMAND_CHANGE_SQL),
        (trip_metrics.zone_hourly_demand, trip_metrics.ZONE_HOURLY_DEMAND_SQL),
        (star.star_join, star.STAR_JOIN_SQL),
        (quality.dedupe_trips, quality.DEDUPE_TRIPS_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_hot_zone(spark, skewed, fn, sql):
    share = read_source_table(spark, skewed, "trip_records").select(F.avg((F.col("pulocationid") == 142).cast("double"))).first()[0]
    assert share > 0.3
    check_against_sql(fn(spark, skewed), skewed, sql)

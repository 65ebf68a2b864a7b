import pytest
from conftest import check_against_sql, sql_frame

from tripyard.plans import fleet
from tripyard.plans import trip_metrics as tm
from tripyard.plans import zone_metrics as zm

CASES = [
    (tm.daily_kpis, tm.DAILY_KPIS_SQL),
    (tm.passenger_mix, tm.PASSENGER_MIX_SQL),
    (tm.payment_mix_daily, tm.PAYMENT_MIX_DAILY_SQL),
    (tm.refunds_daily, tm.REFUNDS_DAILY_SQL),
    (tm.overnight_trips, tm.OVERNIGHT_TRIPS_SQL),
    (tm.vendor_daily_share, tm.VENDOR_DAILY_SHARE_SQL),
    (tm.week_hour_heatmap, tm.WEEK_HOUR_HEATMAP_SQL),
    (tm.weekly_trip_summary, tm.WEEKLY_TRIP_SUMMARY_SQL),
    (tm.zone_hourly_demand, tm.ZONE_HOURLY_DEMAND_SQL),
    (tm.running_monthly_revenue, tm.RUNNING_MONTHLY_REVENUE_SQL),
    (tm.late_trip_arrivals, tm.LATE_TRIP_ARRIVALS_SQL),
    (tm.busiest_pickup_minute, tm.BUSIEST_PICKUP_MINUTE_SQL),
    (tm.zone_demand_change, tm.ZONE_DEMAND_CHANGE_SQL),
    (tm.demand_anomalies, tm.DEMAND_ANOMALIES_SQL),
    (fleet.peak_trips_under_way, fleet.PEAK_TRIPS_UNDER_WAY_SQL),
    (fleet.pooled_trips, fleet.POOLED_TRIPS_SQL),
    (zm.airport_trips_daily, zm.AIRPORT_TRIPS_DAILY_SQL),
    (zm.borough_flow_matrix, zm.BOROUGH_FLOW_MATRIX_SQL),
    (zm.daily_borough_revenue, zm.DAILY_BOROUGH_REVENUE_SQL),
    (zm.tip_rate_by_borough, zm.TIP_RATE_BY_BOROUGH_SQL),
    (zm.revenue_rollup, zm.REVENUE_ROLLUP_SQL),
    (zm.zone_monthly_rank, zm.ZONE_MONTHLY_RANK_SQL),
    (zm.top_routes, zm.TOP_ROUTES_SQL),
    (zm.route_stats, zm.ROUTE_STATS_SQL),
    (zm.trip_duration_percentiles, zm.TRIP_DURATION_PERCENTILES_SQL),
    (zm.zone_net_flow_daily, zm.ZONE_NET_FLOW_DAILY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    check_against_sql(fn(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_routes_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    got = tm.approx_distinct_routes_daily(spark, tables).toPandas().set_index("pickup_date")
    exact = sql_frame(tables, tm.EXACT_DISTINCT_ROUTES_DAILY_SQL)
    exact["pickup_date"] = exact["pickup_date"].dt.date
    exact = exact.set_index("pickup_date")
    assert sorted(got.index) == sorted(exact.index)
    joined = got.join(exact, rsuffix="_exact")
    assert (joined.trips == joined.trips_exact).all()
    assert ((joined.distinct_routes - joined.distinct_routes_exact).abs() <= 0.05 * joined.distinct_routes_exact).all()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fare_quantiles_rank_window(spark, request, which):
    tables = request.getfixturevalue(which)
    got = tm.approx_fare_quantiles(spark, tables).toPandas()
    trips = sql_frame(tables, "SELECT ratecodeid, fare_amount FROM trip_records")
    for _, row in got.iterrows():
        if row.ratecodeid != row.ratecodeid or row.ratecodeid is None:
            fares = trips[trips.ratecodeid.isna()].fare_amount.sort_values().tolist()
        else:
            fares = trips[trips.ratecodeid == row.ratecodeid].fare_amount.sort_values().tolist()
        n = len(fares)
        assert row.trips == n
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo, hi = (p - 0.01) * n, (p + 0.01) * n
            ranks = [i + 1 for i, f in enumerate(fares) if f == v]
            assert ranks, f"{v} is not a fare of the group"
            # the value at 1-based rank r spans [r - 1, r] of the sorted order
            assert any(r - 1 <= hi and r >= lo for r in ranks)

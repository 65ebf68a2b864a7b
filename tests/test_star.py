import datetime as dt

import pytest
from conftest import check_against_sql, sql_frame
from pyspark.sql import functions as F

from tripyard.plans import star


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_star_join(spark, request, which):
    tables = request.getfixturevalue(which)
    check_against_sql(star.star_join(spark, tables), tables, star.STAR_JOIN_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_star_summary_whole_range(spark, request, which):
    tables = request.getfixturevalue(which)
    got = star.star_summary(spark, tables).toPandas()
    check_against_sql(star.star_summary(spark, tables), tables, star.STAR_SUMMARY_SQL)
    assert list(got.revenue) == sorted(got.revenue, reverse=True)


def test_star_summary_window_pushes_filter(spark, sf001):
    df = star.star_summary(spark, sf001, "2032-01-01", "2032-01-07")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "tpep_pickup_datetime" in plan
    expected = star.STAR_SUMMARY_SQL.replace(
        "GROUP BY 1, 2",
        "WHERE t.tpep_pickup_datetime >= TIMESTAMP '2032-01-01' AND t.tpep_pickup_datetime < TIMESTAMP '2032-01-08' GROUP BY 1, 2",
    )
    check_against_sql(df, sf001, expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hourly_rate_summary(spark, request, which):
    tables = request.getfixturevalue(which)
    check_against_sql(star.hourly_rate_summary(spark, tables), tables, star.HOURLY_RATE_SUMMARY_SQL)
    got = star.hourly_rate_summary(spark, tables, "2032-01-01", "2032-01-07")
    check_against_sql(got, tables, star.hourly_rate_summary_sql("2032-01-01", "2032-01-07"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_demand_gaps(spark, request, which):
    tables = request.getfixturevalue(which)
    got = star.demand_gaps(spark, tables, "2032-01-01", "2032-01-10")
    check_against_sql(got, tables, star.demand_gaps_sql("2032-01-01", "2032-01-10"))


def test_demand_gaps_rejects_reversed_window(spark, sf001):
    with pytest.raises(ValueError):
        star.demand_gaps(spark, sf001, "2032-01-10", "2032-01-01")


def test_dims(spark, sf001):
    check_against_sql(star.dim_payment(spark, sf001), sf001, star.DIM_PAYMENT_SQL)
    check_against_sql(star.dim_ratecode(spark, sf001), sf001, star.DIM_RATECODE_SQL)


def test_dim_time_matches_sql(spark, sf001):
    got = star.time_dimension(spark, "2034-01-01", "2034-01-03", 2)
    check_against_sql(got, sf001, star.dim_time_sql("2032-01-01", "2032-01-03"))


def test_dim_time_edges(spark):
    assert star.time_dimension(spark, "2024-01-01", "2024-01-01").count() == 1440
    assert star.time_dimension(spark, "2024-01-01", "2024-01-01", end_style="midnight").count() == 1
    assert star.time_dimension(spark, "2024-01-01", "2024-01-03").count() == 4320
    assert star.time_dimension(spark, "2024-01-01", "2024-01-03", end_style="midnight").count() == 2881
    week = star.time_dimension(spark, "2024-12-30", "2024-12-30").select("weekofyear", "year").distinct().collect()
    assert [(r.weekofyear, r.year) for r in week] == [(1, 2024)]
    week = star.time_dimension(spark, "2032-12-27", "2032-12-27").select("weekofyear").distinct().collect()
    assert [r.weekofyear for r in week] == [53]
    # 2026-02-28 shifted back two years stays 2024-02-28
    first = star.time_dimension(spark, "2026-02-28", "2026-02-28", 2).agg(F.min("Date")).first()[0]
    assert first == dt.datetime(2024, 2, 28)
    with pytest.raises(ValueError):
        star.time_dimension(spark, "2024-01-03", "2024-01-01")


def test_dim_time_from_run_request(spark, sf001):
    runs = sql_frame(sf001, "SELECT * FROM run_requests WHERE mode = 'batch' ORDER BY requested_at, run_id LIMIT 1")
    row = runs.iloc[0]
    got = star.dim_time(spark, sf001)
    from tripyard.functions.timekeys import shift_years_py

    offset = int(row.data_year_offset)
    days = (shift_years_py(row.end_date.date(), offset) - shift_years_py(row.start_date.date(), offset)).days + 1
    assert got.count() == days * 1440
    assert got.select("timeid").distinct().count() == days * 1440
    with pytest.raises(ValueError):
        star.dim_time(spark, sf001, run_id=-1)


def test_dim_time_takes_the_earliest_run_with_a_valid_window(spark, tmp_path):
    day, at = dt.date, dt.datetime(2034, 1, 1)
    runs = [  # made up for this test
        (1, at, "batch", day(2034, 3, 9), day(2034, 3, 2), 2),
        (2, at + dt.timedelta(days=1), "batch", None, day(2034, 3, 2), 2),
        (3, at + dt.timedelta(days=2), "batch", day(2034, 3, 1), day(2034, 3, 2), 2),
    ]
    kinds = "run_id long, requested_at timestamp, mode string, start_date date, end_date date, data_year_offset int"
    spark.createDataFrame(runs, kinds).write.parquet(str(tmp_path / "run_requests.parquet"))
    got = star.dim_time(spark, str(tmp_path)).agg(F.min("timeid"), F.max("timeid"), F.count("*")).first()
    assert tuple(got) == (203203010000, 203203022359, 2880)
    for run_id in (1, 2):
        with pytest.raises(ValueError):
            star.dim_time(spark, str(tmp_path), run_id=run_id)


def test_trip_ids_unique(spark, sf001):
    from tripyard.sources.tables import read_source_table

    fact = star.trip_fact(read_source_table(spark, sf001, "trip_records"))
    n = fact.count()
    assert fact.select("tripid").distinct().count() == n
    assert fact.where(F.col("tripid").isNull()).count() == 0
    assert dict(fact.dtypes)["ratecodeid"] == "int"


def test_sql_query_binds_parameters(spark, sf001):
    got = star.sql_query(
        spark,
        sf001,
        "SELECT count(*) AS n FROM facttrip WHERE source_day BETWEEN :a AND :b",
        {"a": dt.date(2032, 1, 1), "b": dt.date(2032, 1, 7)},
    ).first()
    expected = sql_frame(sf001, "SELECT count(*) AS n FROM trip_records WHERE source_day BETWEEN '2032-01-01' AND '2032-01-07'")
    assert got.n == expected.n[0]
    assert star.sql_query(spark, sf001).count() > 0


def test_monotonic_ids_are_unique(spark, sf001):
    from tripyard.sources.tables import read_source_table

    fact = star.trip_fact(read_source_table(spark, sf001, "trip_records").repartition(5), ids="monotonic")
    assert fact.select("tripid").distinct().count() == fact.count()
    with pytest.raises(ValueError):
        star.trip_fact(read_source_table(spark, sf001, "trip_records"), ids="random")


def test_extend_time_dimension_order_free_and_idempotent(spark, sf001, tmp_path):
    from tripyard.plans import loads
    from tripyard.sinks import ensure_namespace
    from tripyard.sources.tables import read_source_table

    windows = loads.batch_windows(read_source_table(spark, sf001, "run_requests")).collect()
    ensure_namespace(spark, "dimtime_a", str(tmp_path / "a"))
    ensure_namespace(spark, "dimtime_b", str(tmp_path / "b"))
    schema = "start_date date, end_date date, data_year_offset int"
    for w in windows:
        loads.extend_time_dimension(spark, spark.createDataFrame([tuple(w)], schema), "dimtime_a.t")
    for w in reversed(windows):
        loads.extend_time_dimension(spark, spark.createDataFrame([tuple(w)], schema), "dimtime_b.t")
    again = loads.extend_time_dimension(spark, spark.createDataFrame([tuple(windows[0])], schema), "dimtime_b.t")
    a = sorted(r.timeid for r in spark.table("dimtime_a.t").select("timeid").collect())
    b = sorted(r.timeid for r in again.select("timeid").collect())
    assert a == b and len(a) == len(set(a)) > 0

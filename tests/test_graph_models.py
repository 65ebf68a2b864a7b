import numpy as np
import pytest
from conftest import sql_frame

from tripyard.operators.pagerank import pagerank
from tripyard.operators.shortest_paths import shortest_paths
from tripyard.plans import graph, models


def numpy_pagerank(nodes, edges, d=0.85):
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, t, c in edges:
        if s in index and t in index and s != t:
            w[index[s], index[t]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # rank = (1-d)/n + d * M rank, solved exactly
    rank = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    return {v: rank[i] for v, i in index.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_zone_flow_rank_matches_exact_solution(spark, request, which):
    tables = request.getfixturevalue(which)
    nodes = sql_frame(tables, "SELECT DISTINCT locationid FROM taxi_zones").locationid.tolist()
    edges = sql_frame(
        tables, "SELECT pulocationid, dolocationid, count(*) AS c FROM trip_records GROUP BY 1, 2"
    ).itertuples(index=False)
    expected = numpy_pagerank(nodes, list(edges))
    got = {r.locationid: r.rank for r in graph.zone_flow_rank(spark, tables).collect()}
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-7, abs=1e-12)


def test_pagerank_small_graph_with_dangling_node(spark):
    # a made-up three-node graph: c has no out-edges
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    edges = spark.createDataFrame([(1, 2, 2.0), (2, 1, 1.0), (2, 3, 1.0), (1, 9, 5.0)], "src long, dst long, weight double")
    got = {r.node: r.rank for r in pagerank(nodes, edges).collect()}
    expected = numpy_pagerank([1, 2, 3], [(1, 2, 2.0), (2, 1, 1.0), (2, 3, 1.0)])
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-8)


@pytest.mark.parametrize("which, min_trips", [("sf001", 3), ("odd", 1)])
def test_travel_times_equal_every_chain_tried(spark, request, which, min_trips):
    tables = request.getfixturevalue(which)
    zones = sorted(sql_frame(tables, "SELECT DISTINCT locationid FROM taxi_zones").locationid)
    routes = sql_frame(
        tables,
        f"""SELECT pulocationid AS u, dolocationid AS v, median(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 6e7 AS m
            FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND pulocationid != dolocationid
            GROUP BY ALL HAVING count(*) >= {min_trips}""",
    )
    at = {zone: i for i, zone in enumerate(zones)}
    direct = np.full((len(zones), len(zones)), np.inf)
    for route in routes.itertuples():
        if route.u in at and route.v in at:
            direct[at[route.u], at[route.v]] = route.m
    best = direct.copy()
    for via in range(len(zones)):
        best = np.minimum(best, best[:, via, None] + best[None, via, :])
    np.fill_diagonal(best, np.inf)
    rows = graph.zone_travel_times(spark, tables, min_trips=min_trips).collect()
    assert len(rows) == np.isfinite(best).sum() > 0
    assert any(row.direct_minutes is None for row in rows)
    for row in rows:
        u, v = at[row.from_locationid], at[row.to_locationid]
        assert row.minutes == pytest.approx(best[u, v], rel=1e-9)
        assert (row.direct_minutes or np.inf) == pytest.approx(direct[u, v], rel=1e-9)


def test_shortest_path_through_many_nodes(spark):
    # a made-up line of 20 nodes, with one costly shortcut and a repeated edge
    edges = spark.createDataFrame([(i, i + 1, 2) for i in range(20)] + [(0, 20, 41), (3, 4, 9), (5, 5, 1)], "src int, dst int, cost long")
    found = {(row.src, row.dst): row.cost for row in shortest_paths(edges).collect()}
    assert found == {(i, j): 2 * (j - i) for i in range(21) for j in range(i + 1, 21)}
    assert shortest_paths(edges.limit(0)).count() == 0


def test_fare_model_meets_error_bounds(spark, sf001):
    scored = models.fare_estimate_model(spark, sf001).toPandas()
    assert len(scored) > 0
    assert (scored.source_day >= __import__("datetime").date(2032, 3, 1)).all()
    mae = (scored.fare_amount - scored.predicted_fare).abs().mean()
    train = sql_frame(
        sf001,
        """SELECT avg(fare_amount) AS m FROM trip_records WHERE tpep_dropoff_datetime > tpep_pickup_datetime
           AND trip_distance > 0 AND trip_distance < 100 AND fare_amount > 0 AND fare_amount < 500
           AND ratecodeid = 1 AND source_day < DATE '2032-03-01'""",
    ).m[0]
    baseline = (scored.fare_amount - train).abs().mean()
    assert mae <= 2.0
    assert mae <= 0.5 * baseline


def test_duration_model_explains_half_the_variance(spark, sf001):
    scored = models.duration_estimate_model(spark, sf001).toPandas()
    y = scored.duration_minutes
    sse = ((y - scored.predicted_minutes) ** 2).sum()
    sst = ((y - y.mean()) ** 2).sum()
    assert 1 - sse / sst >= 0.5


def test_demand_forecast_backtest(spark, sf001):
    import datetime as dt

    end = dt.date(2032, 3, 24)
    forecast = models.demand_forecast(spark, sf001, data_end=end).toPandas()
    actual = sql_frame(
        sf001,
        """SELECT pulocationid, count(*) AS n FROM trip_records
           WHERE tpep_pickup_datetime >= TIMESTAMP '2032-03-25' AND tpep_pickup_datetime < TIMESTAMP '2032-04-01'
           GROUP BY 1""",
    )
    assert forecast.hour_start.min() >= dt.datetime(2032, 3, 25)
    assert forecast.hour_start.max() < dt.datetime(2032, 4, 1)
    assert len(forecast) == 265 * 7 * 24 and not forecast.duplicated(["pulocationid", "hour_start"]).any()
    # weekly volume within 15% and zone volumes tracking the actual ones
    assert abs(forecast.forecast_pickups.sum() - actual.n.sum()) <= 0.15 * actual.n.sum()
    per_zone = actual.set_index("pulocationid").n.to_frame().join(
        forecast.groupby("pulocationid").forecast_pickups.sum(), how="outer"
    ).fillna(0.0)
    assert per_zone.n.corr(per_zone.forecast_pickups) > 0.9


def test_saved_fare_model_is_reusable(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    path = str(tmp_path / "fare-model")
    first = sorted(r.predicted_fare for r in models.fare_estimate_model(spark, sf001, model_path=path).collect())
    _, test = models._split(spark, sf001, models.DEFAULT_SPLIT)
    again = sorted(r.prediction for r in PipelineModel.load(path).transform(test).select("prediction").collect())
    assert len(again) == len(first) > 0
    assert again == pytest.approx(first)

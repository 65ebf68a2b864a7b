import datetime as dt
import random
from functools import cache

from pyspark.sql import functions as F

from tripyard.plans.fleet import pooled_trips
from tripyard.plans.quality import RECORD_COLUMNS

MIDNIGHT = dt.datetime(2032, 1, 2)


def most_pairs(minutes):
    """Every way to pair rides at most 5 minutes apart, tried out."""

    @cache
    def best(left):
        if not left:
            return 0
        first, rest = left[0], left[1:]
        shared = [1 + best(rest[:i] + rest[i + 1 :]) for i, other in enumerate(rest) if abs(other - first) <= 5]
        return max([best(rest), *shared])

    return best(tuple(minutes))


def test_pairs_are_the_most_possible(spark, tmp_path):
    # made-up rides around midnight; distance keeps rides of the same minute apart, and every third ride is stored twice
    draw = random.Random(5)
    routes = {route: [draw.randint(-30, 30) for _ in range(draw.randint(1, 9))] for route in range(40)}
    routes[40] = [-2, 3]  # exactly 5 minutes, on two dates
    rides = [
        (route, float(i), MIDNIGHT + dt.timedelta(minutes=at), 10.0) for route, times in routes.items() for i, at in enumerate(times)
    ]
    refunds = [(40, 9.0, MIDNIGHT, -10.0), (41, 0.0, MIDNIGHT, -10.0)]
    rows = spark.createDataFrame(
        rides + rides[::3] + refunds, "pulocationid long, trip_distance double, tpep_pickup_datetime timestamp_ntz, total_amount double"
    ).withColumn("dolocationid", F.lit(7).cast("long"))
    known = rows.columns
    rows.select(*(F.col(c) if c in known else F.lit(None).cast("string").alias(c) for c in RECORD_COLUMNS)).write.parquet(
        f"{tmp_path}/trip_records.parquet"
    )
    found = {row.pulocationid: (row.rides, row.shared_pairs) for row in pooled_trips(spark, str(tmp_path)).collect()}
    assert found == {route: (len(times), most_pairs(times)) for route, times in routes.items()}

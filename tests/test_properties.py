"""Property checks of the time keys and the minute spine."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripyard.functions import minute_key
from tripyard.plans.star import minute_spine

moments = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 12, 31))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(moments, min_size=2, max_size=40))
def test_minute_keys_follow_minute_order(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp_ntz")
    rows = df.select("ts", minute_key("ts").alias("k")).collect()
    for a in rows:
        for b in rows:
            ma, mb = a.ts.replace(second=0, microsecond=0), b.ts.replace(second=0, microsecond=0)
            assert (a.k < b.k) == (ma < mb)
            assert (a.k == b.k) == (ma == mb)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2050, 12, 28)), st.integers(min_value=0, max_value=2))
def test_minute_spine_has_no_gaps(spark, start, extra_days):
    end = start + dt.timedelta(days=extra_days)
    spine = minute_spine(spark, start, end)
    stats = spine.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("Date").alias("d"),
        F.min("Date").alias("lo"),
        F.max("Date").alias("hi"),
    ).first()
    assert stats.n == stats.d == (extra_days + 1) * 1440
    assert stats.lo == dt.datetime.combine(start, dt.time())
    assert stats.hi == dt.datetime.combine(end, dt.time(23, 59))

import datetime as dt
import uuid

import pytest

from tripyard.plans.zone_history import load_zone_history, trips_by_zone_version

JAN, FEB, MAR = dt.date(2032, 1, 1), dt.date(2032, 2, 1), dt.date(2032, 3, 1)
SCHEMA = "locationid long, borough string, zone string, service_zone string"


def history_of(spark, table, files):
    for day, rows in files:
        found = load_zone_history(spark, spark.createDataFrame(rows, SCHEMA), day, table)
    return sorted((row.locationid, row.zone, row.valid_from, row.valid_to) for row in found.collect())


@pytest.fixture
def table():
    return f"zones_{uuid.uuid4().hex[:8]}.history"


def test_versions_close_and_return(spark, table):
    # made-up zones: 1 stays, 2 is renamed, 3 leaves and returns, 4 comes late
    one, two, three, four = (1, "A", "one", None), (2, "A", "two", "B"), (3, "A", "three", "B"), (4, "A", "four", "B")
    files = [(JAN, [one, two, three, three]), (FEB, [one, (2, "A", "Two", "B")]), (MAR, [one, (2, "A", "Two", "B"), three, four])]
    expected = [
        (1, "one", JAN, None), (2, "Two", FEB, None), (2, "two", JAN, FEB),
        (3, "three", JAN, FEB), (3, "three", MAR, None), (4, "four", MAR, None),
    ]
    assert history_of(spark, table, files) == expected
    view = spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
    assert history_of(spark, table, [files[-1]]) == expected
    assert spark.sql(f"SHOW CREATE TABLE {table}").first()[0] == view  # nothing was published again
    # a corrected file for the same day takes back what the first one did
    assert history_of(spark, table, [(MAR, [one, (2, "A", "Two", "B")])]) == expected[:4]
    with pytest.raises(ValueError, match="older"):
        history_of(spark, table, [(FEB, [one])])


def test_unchanged_and_empty_files(spark, table):
    one = (1, "A", "one", None)
    assert history_of(spark, table, [(JAN, [one]), (MAR, [one])]) == [(1, "one", JAN, None)]
    with pytest.raises(ValueError, match="older"):  # the unchanged file counts as loaded
        history_of(spark, table, [(FEB, [])])
    assert history_of(spark, table, [(MAR, [])]) == [(1, "one", JAN, MAR)]
    with pytest.raises(ValueError, match="several ways"):
        history_of(spark, table, [(MAR, [one, (1, "A", "uno", None)])])


def test_trips_keep_the_label_of_their_day(spark, table):
    history_of(spark, table, [(JAN, [(1, "A", "old", None)]), (FEB, [(1, "A", "new", None), (2, "A", "quiet", None)])])
    pickups = [(1, "2032-01-31 23:59:59"), (1, "2032-02-01 00:00:00"), (1, "2032-02-01 00:00:00"), (1, "2031-12-31 12:00:00"), (9, "2032-02-02 12:00:00")]
    trips = spark.createDataFrame(pickups, "pulocationid long, at string").selectExpr("pulocationid", "cast(at AS timestamp_ntz) AS tpep_pickup_datetime")
    found = {(row.zone, row.trips) for row in trips_by_zone_version(trips, spark.table(table)).collect()}
    assert found == {("old", 1), ("new", 2), ("quiet", 0)}

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from conftest import check_against_sql

from tripyard.plans import landing_audit as la
from tripyard.plans import quality as q

CASES = [
    (q.dedupe_trips, q.DEDUPE_TRIPS_SQL),
    (q.fare_reconciliation, q.FARE_RECONCILIATION_SQL),
    (q.speed_outliers, q.SPEED_OUTLIERS_SQL),
    (q.trip_quality_check, q.TRIP_QUALITY_CHECK_SQL),
    (q.zone_name_conflicts, q.ZONE_NAME_CONFLICTS_SQL),
    (q.duplicate_books, q.DUPLICATE_BOOKS_SQL),
    (q.quality_by_vendor, q.QUALITY_BY_VENDOR_SQL),
    (la.resolve_run_days, la.RESOLVE_RUN_DAYS_SQL),
    (la.landing_report, la.landing_report_sql()),
    (la.resume_landing, la.resume_landing_sql()),
    (la.landing_gaps, la.LANDING_GAPS_SQL),
    (la.copy_failure_summary, la.COPY_FAILURE_SUMMARY_SQL),
    (la.run_outcomes, la.run_outcomes_sql()),
    (la.size_mismatches, la.SIZE_MISMATCHES_SQL),
    (la.missing_source_days, la.MISSING_SOURCE_DAYS_SQL),
    (la.late_file_reload_days, la.LATE_FILE_RELOAD_DAYS_SQL),
    (la.landing_completeness, la.LANDING_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, fn, sql):
    tables = request.getfixturevalue(which)
    check_against_sql(fn(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_dimension_orphans(spark, request, which):
    tables = request.getfixturevalue(which)
    got = q.fact_dimension_orphans(spark, tables, "2032-01-05", "2032-01-20")
    check_against_sql(got, tables, q.fact_dimension_orphans_sql("2032-01-05", "2032-01-20"))


def test_quality_split_is_whole(spark, sf001, tmp_path):
    from tripyard.sources.tables import read_source_table

    trips = read_source_table(spark, sf001, "trip_records")
    zones = read_source_table(spark, sf001, "taxi_zones")
    clean, quarantine = q.check_trips(spark, trips, zones, str(tmp_path / "checked"))
    assert clean.count() + quarantine.count() == trips.count()
    assert quarantine.where("size(reasons) = 0").count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_late_files_with_explicit_cutoff(spark, request, which):
    tables = request.getfixturevalue(which)
    cutoff = "2034-02-02 00:00:30"
    got = la.late_file_reload_days(spark, tables, cutoff=cutoff)
    check_against_sql(
        got,
        tables,
        la.LATE_FILE_RELOAD_DAYS_SQL.replace("(SELECT max(started_at) FROM fact_loads WHERE status = 'success')", f"TIMESTAMP '{cutoff}'"),
    )


SORTS = """
import sys
from pyspark.sql import SparkSession
from tripyard.plans.quality import trip_quality_check
tables, out = sys.argv[1:]
conf = {"spark.ui.enabled": "false", "spark.eventLog.enabled": "true", "spark.eventLog.dir": out, "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.compress": "false", "spark.sql.warehouse.dir": out + "/warehouse"}
spark = SparkSession.builder.master("local[2]").config(map=conf).getOrCreate()
trip_quality_check(spark, tables, out + "/checked")
spark.stop()
"""


def test_quality_check_writes_without_sorting(sf0001, tmp_path):
    root = Path(__file__).parents[1]
    env = os.environ | {"PYTHONPATH": os.pathsep.join([str(root), os.environ.get("PYTHONPATH", "")])}
    subprocess.run([sys.executable, "-c", SORTS, sf0001, str(tmp_path)], check=True, env=env, timeout=300)
    (log,) = (path for path in tmp_path.iterdir() if path.is_file() and not path.name.startswith("."))
    plans = [json.loads(line)["physicalPlanDescription"] for line in log.open() if "physicalPlanDescription" in line]
    writes = [plan for plan in plans if "WriteFiles" in plan]
    assert writes and not any("Sort" in plan for plan in writes)

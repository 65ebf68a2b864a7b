"""Reloads and appends leave other facts alone; landing rejects incomplete downloads."""

from __future__ import annotations

import datetime as dt
import io
import urllib.error
import urllib.request
import uuid

import pytest
from pyspark.sql import functions as F

from tripyard.plans.ingest import _copy_one
from tripyard.plans.loads import load_trip_facts
from tripyard.sources.fetch import FetchTimeout, HttpFetcher, MirrorFetcher, split_location
from tripyard.sources.files import day_folder
from tripyard.sources.tables import read_source_table

DAYS = [dt.date(2032, 1, d) for d in (1, 2, 3)]


def land(spark, tables_dir, root, days, shift=0):
    """Day folders with the trips of each day; ``shift`` files them that many days later."""
    trips = read_source_table(spark, tables_dir, "trip_records")
    for day in days:
        trips.where(F.col("source_day") == day).write.parquet(day_folder(str(root), day + dt.timedelta(days=shift)))


@pytest.fixture
def table(spark):
    return f"facts_{uuid.uuid4().hex[:8]}.facttrip"


def per_day(rows):
    return {r[0]: r[1] for r in rows.groupBy("source_day").count().collect()}


def test_reload_keeps_facts_of_a_missing_folder(spark, sf0001, tmp_path, table):
    land(spark, sf0001, tmp_path / "a", DAYS)
    land(spark, sf0001, tmp_path / "b", [DAYS[0], DAYS[2]])
    before = per_day(load_trip_facts(spark, str(tmp_path / "a"), table, DAYS[0], DAYS[-1]))
    assert set(before) == set(DAYS)
    after = load_trip_facts(spark, str(tmp_path / "b"), table, DAYS[0], DAYS[-1], on_missing="skip")
    assert per_day(after) == before


def test_files_count_for_their_folder_not_their_source_day(spark, sf0001, tmp_path, table):
    land(spark, sf0001, tmp_path / "a", DAYS)
    land(spark, sf0001, tmp_path / "b", DAYS[:1], shift=400)
    before = load_trip_facts(spark, str(tmp_path / "a"), table, DAYS[0], DAYS[-1]).count()
    late = DAYS[0] + dt.timedelta(days=400)
    for _ in range(2):
        rows = load_trip_facts(spark, str(tmp_path / "b"), table, late, late)
        assert rows.count() == before + spark.table(table).where(F.col("folder_day") == late).count()
    assert rows.select("tripid").distinct().count() == rows.count()


def test_appending_twice_gives_new_ids_and_keeps_old_ones(spark, sf0001, tmp_path, table):
    land(spark, sf0001, tmp_path, DAYS)
    first = {r[0] for r in load_trip_facts(spark, str(tmp_path), table, DAYS[0], DAYS[-1], mode="append").select("tripid").collect()}
    both = [r[0] for r in load_trip_facts(spark, str(tmp_path), table, DAYS[0], DAYS[-1], mode="append").select("tripid").collect()]
    assert len(set(both)) == len(both) == 2 * len(first) and first < set(both)


class Response(io.BytesIO):
    """A made-up download that announces more bytes than it may deliver."""

    def __init__(self, content: bytes, announced: int):
        super().__init__(content)
        self.headers = {"Content-Length": str(announced)}

    def open(self, uri):
        return self


def test_cut_off_download_fails_and_keeps_the_earlier_copy(tmp_path):
    target = str(tmp_path / "day" / "file.parquet")
    assert _copy_one(Response(b"x" * 100, 100), "any", target) == 100
    with pytest.raises(OSError, match="40 of 100"):
        _copy_one(Response(b"y" * 40, 100), "any", target)
    assert [p.name for p in (tmp_path / "day").iterdir()] == ["file.parquet"]
    assert (tmp_path / "day" / "file.parquet").read_bytes() == b"x" * 100


@pytest.mark.parametrize("error", [TimeoutError(), urllib.error.URLError(TimeoutError("timed out"))])
def test_connection_timeout_is_a_timeout(monkeypatch, error):
    def fail(*args, **kwargs):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", fail)
    with pytest.raises(FetchTimeout):
        HttpFetcher().open("http://source.example/file")


@pytest.mark.parametrize("name", ["a b.parquet", "part#1.parquet", "100%20.parquet"])
def test_file_names_are_kept_as_they_are(tmp_path, name):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / name).write_bytes(b"rows")
    fetcher = MirrorFetcher("https://data/", str(tmp_path / "source"))
    assert _copy_one(fetcher, f"https://data/{name}", f"file://{tmp_path}/landed/{name}") == 4
    assert (tmp_path / "landed" / name).read_bytes() == b"rows"


def test_one_root_serves_spark_and_the_copies():
    assert split_location("s3a://lake/land/2032/01/01/a b#1.parquet") == ("s3://lake", "land/2032/01/01/a b#1.parquet")
    assert split_location("hdfs://name:8020/land/a") == ("hdfs://name:8020", "land/a")
    assert split_location("/land/a") == split_location("file:/land/a") == split_location("file:///land/a") == ("file:///", "/land/a")

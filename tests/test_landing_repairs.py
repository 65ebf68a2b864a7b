"""Remote listings, repairs of landed files and syncs of a database table, over made-up sources."""

from __future__ import annotations

import datetime as dt
import io
import json
import uuid
from pathlib import Path

import pytest

from tripyard.plans import ingest, landing_audit
from tripyard.sources.fetch import MirrorFetcher
from tripyard.sources.listing import JsonFolderLister, file_manifest, list_remote_days

T = dt.datetime(2022, 1, 1, 12)
DAYS = [dt.date(2032, 1, day) for day in (1, 2, 3, 4)]


def test_every_page_is_listed_and_failing_days_are_skipped(spark, tmp_path):
    class Source:
        """Seven entries a day; the second day has no folder, and the third breaks off after its first page."""

        def page(self, day, token, size):
            if day.day == 2:
                raise FileNotFoundError("no such folder")
            if day.day == 3 and token:
                raise TimeoutError("no answer")
            start = token or 0
            names = [f"f{i}.parquet" for i in range(5)] + ["_SUCCESS", "f0.parquet"]
            entries = [(name, f"https://source/{day}/{i}/{name}", i, T) for i, name in enumerate(names)]
            return entries[start : start + size], start + size if start + size < len(entries) else None

    found = []
    # with pages of 7 and more, the third day fits on one page
    for size, days_at_once, days_listed in ((2, 1, 2), (7, 3, 3), (100, 10, 3)):
        listed, skipped = list_remote_days(spark, Source(), DAYS[0], DAYS[3], str(tmp_path / str(size)), size, days_at_once)
        assert listed.count() == 7 * days_listed and skipped.count() == 4 - days_listed
        rows = file_manifest(listed).where("source_day != DATE'2032-01-03'").orderBy("source_day", "name").collect()
        found.append([(row.source_day, row.name, row.uri[-14:], row.size_bytes) for row in rows])
    assert found[0] == found[1] == found[2] and len(found[0]) == 10
    assert found[0][0] == (DAYS[0], "f0.parquet", "1/6/f0.parquet", 6)  # the larger of two equally late entries
    with pytest.raises(ValueError):
        list_remote_days(spark, Source(), DAYS[3], DAYS[0], str(tmp_path / "none"))


def test_json_pages_are_followed(monkeypatch):
    asked = []

    def answer(request, timeout):
        asked.append(request.full_url)
        page = int(request.full_url.rsplit("=", 1)[1])
        entries = [{"name": f"{i}", "download_url": f"https://files/{i}", "size": i} for i in range(5)][2 * page - 2 : 2 * page]
        return io.BytesIO(json.dumps(entries).encode())

    monkeypatch.setattr("urllib.request.urlopen", answer)
    lister = JsonFolderLister("https://source/year={year}/month={month}/day={day}?size={size}&page={page}")
    entries, token = [], None
    while True:
        found, token = lister.page(DAYS[0], token, 2)
        entries += found
        if token is None:
            break
    assert [entry[0] for entry in entries] == list("01234") and len(asked) == 3
    assert asked[0] == "https://source/year=2032/month=1/day=1?size=2&page=1"


def test_damaged_files_are_replaced_by_complete_copies_only(spark, tmp_path):
    source, landing = tmp_path / "source", tmp_path / "landing"
    entries, log = [], []
    # name, bytes landed, bytes at the source, bytes the source now delivers
    for i, (name, landed, listed, delivered) in enumerate(
        [("ok", 10, 10, 10), ("short", 4, 10, 10), ("unknown", None, 10, 10), ("still_short", 4, 10, 7)]
    ):
        name += ".parquet"
        for folder, size in ((source, delivered), (landing / "2032/01/01", landed or 1)):
            folder.mkdir(parents=True, exist_ok=True)
            (folder / name).write_bytes(b"x" * size)
        entries.append((DAYS[0], name, f"https://source/{name}", listed, T))
        log.append((i, 1, DAYS[0], DAYS[0], name, landed, "success", None, T, T))
    log += [(9, 1, DAYS[0], DAYS[0], "ok.parquet", 3, "success", None, T - dt.timedelta(hours=1), T), log[1]]
    listing = spark.createDataFrame(entries, "source_day date, name string, uri string, size_bytes long, listed_at timestamp_ntz")
    attempts = spark.createDataFrame(
        log,
        "attempt_id long, run_id long, target_day date, source_day date, name string, size_bytes long, status string, "
        "error string, started_at timestamp_ntz, finished_at timestamp_ntz",
    )
    untouched = (landing / "2032/01/01/ok.parquet").stat().st_mtime_ns
    fetcher = MirrorFetcher("https://source/", str(source))
    statuses = ingest.repair_landing(spark, listing, attempts, str(landing), fetcher, str(tmp_path / "status"))
    assert {row.name: row.status for row in statuses.collect()} == {
        "short.parquet": "success", "unknown.parquet": "success", "still_short.parquet": "failed",
    }
    sizes = {path.name: path.stat().st_size for path in (landing / "2032/01/01").glob("*.parquet")}
    assert sizes == {"ok.parquet": 10, "short.parquet": 10, "unknown.parquet": 10, "still_short.parquet": 4}
    assert (landing / "2032/01/01/ok.parquet").stat().st_mtime_ns == untouched
    known = attempts.union(ingest.as_attempts(statuses, attempts, 2))
    assert [row.name for row in landing_audit.damaged_files(listing, known).collect()] == ["still_short.parquet"]

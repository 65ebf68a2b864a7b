import datetime as dt

from tripyard.plans import ingest
from tripyard.sources.fetch import MirrorFetcher
from tripyard.sources.listing import list_source_days, source_folder


def test_list_and_land_local_source_tree(spark, tmp_path):
    root = tmp_path / "source"
    # a made-up source tree: two data files, side files and a missing day
    day1 = root / "year=2024" / "month=3" / "day=7"
    day2 = root / "year=2024" / "month=3" / "day=9"
    day1.mkdir(parents=True)
    day2.mkdir(parents=True)
    (day1 / "trips_a.parquet").write_bytes(b"a" * 1000)
    (day1 / "notes.txt").write_bytes(b"hello")
    (day1 / "_SUCCESS").write_bytes(b"")
    (day2 / "trips_b.parquet").write_bytes(bytes(range(256)) * 4)
    assert source_folder(str(root), dt.date(2024, 3, 7)).endswith("year=2024/month=3/day=7")

    listing = list_source_days(spark, str(root), "2024-03-07", "2024-03-09")
    got = sorted((r.source_day, r.name, r.size_bytes) for r in listing.collect())
    assert got == [
        (dt.date(2024, 3, 7), "notes.txt", 5),
        (dt.date(2024, 3, 7), "trips_a.parquet", 1000),
        (dt.date(2024, 3, 9), "trips_b.parquet", 1024),
    ]

    statuses = ingest.land_range(
        spark, listing, "2024-03-07", "2024-03-09", str(tmp_path / "bronze"),
        MirrorFetcher("file:", ""), str(tmp_path / "status"),
    ).collect()
    assert sorted((r.target_day, r.name, r.status, r.size_bytes) for r in statuses) == [
        (dt.date(2024, 3, 7), "trips_a.parquet", "success", 1000),
        (dt.date(2024, 3, 9), "trips_b.parquet", "success", 1024),
    ]
    assert (tmp_path / "bronze" / "2024" / "03" / "09" / "trips_b.parquet").read_bytes() == bytes(range(256)) * 4


def test_http_fetcher_lands_and_reports_failures(spark, tmp_path):
    from tripyard.sources.fetch import HttpFetcher

    src = tmp_path / "served"
    src.mkdir()
    (src / "ok.parquet").write_bytes(b"x" * 4096)
    # a made-up listing: one file that exists and one that does not
    listing = spark.createDataFrame(
        [
            (dt.date(2024, 5, 1), "ok.parquet", f"file://{src}/ok.parquet", 4096, dt.datetime(2024, 5, 2)),
            (dt.date(2024, 5, 1), "gone.parquet", f"file://{src}/gone.parquet", 10, dt.datetime(2024, 5, 2)),
        ],
        "source_day date, name string, uri string, size_bytes long, listed_at timestamp_ntz",
    )
    got = {
        r.name: r
        for r in ingest.land_day(
            spark, listing, "2024-05-01", str(tmp_path / "bronze"), HttpFetcher(timeout=5), str(tmp_path / "status")
        ).collect()
    }
    assert got["ok.parquet"].status == "success" and got["ok.parquet"].size_bytes == 4096
    assert got["gone.parquet"].status == "failed" and got["gone.parquet"].error
    assert (tmp_path / "bronze" / "2024" / "05" / "01" / "ok.parquet").read_bytes() == b"x" * 4096
    assert not (tmp_path / "bronze" / "2024" / "05" / "01" / "gone.parquet").exists()
    leftovers = [p.name for p in (tmp_path / "bronze" / "2024" / "05" / "01").iterdir() if p.name.endswith(".inprogress")]
    assert leftovers == []

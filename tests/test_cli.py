import pytest

from tripyard.cli import build_parser, run


def test_parser_validates_dates():
    parser = build_parser()
    args = parser.parse_args(["load-facts", "--bronze", "b", "--table", "ns.t", "--start", "2024-01-01", "--end", "2024-01-02"])
    assert args.mode == "replace_days" and str(args.start) == "2024-01-01"
    with pytest.raises(SystemExit):
        parser.parse_args(["load-facts", "--bronze", "b", "--table", "ns.t", "--start", "2024-13-01", "--end", "2024-01-02"])


def test_load_facts_command_rejects_reversed_window(spark):
    args = build_parser().parse_args(
        ["load-facts", "--bronze", "/nonexistent", "--table", "cli.t", "--start", "2024-01-05", "--end", "2024-01-01"]
    )
    with pytest.raises(ValueError):
        run(args, spark)


def test_load_dimensions_command(spark, sf001, tmp_path):
    csv = tmp_path / "zones.txt"
    # a made-up three-zone lookup file
    csv.write_text('LocationID,Borough,Zone,service_zone\n1,Airfield,"Terminal, East",Airports\n2,North,Quay,\n3,North, Pier ,Boro Zone\n')
    args = build_parser().parse_args(
        ["load-dimensions", "--zones-csv", str(csv), "--namespace", "cli_dims", "--start", "2024-01-01", "--end", "2024-01-02"]
    )
    got = {r.table_name: r.row_count for r in run(args, spark).collect()}
    assert got == {"dimlocation": 3, "dimpayment": 6, "dimratecode": 6, "dimtime": 2880}
    zones = spark.table("cli_dims.dimlocation").orderBy("LocationID").collect()
    assert zones[0].Zone == "Terminal, East" and zones[1].service_zone is None and zones[2].Zone == " Pier "


def test_land_command_options():
    args = build_parser().parse_args(
        ["land", "--listing", "l", "--landing-root", "b", "--status-path", "s", "--start", "2026-02-28",
         "--end", "2026-03-01", "--year-offset", "2", "--label", "source"]
    )
    assert (args.year_offset, args.label, args.concurrency) == (2, "source", 10)


def test_dimension_lookups_are_replaced_on_rerun(spark, tmp_path):
    from tripyard.plans import loads

    first = tmp_path / "zones1.txt"
    second = tmp_path / "zones2.txt"
    # made-up lookup files: the second run drops one zone and renames another
    first.write_text("LocationID,Borough,Zone,service_zone\n1,A,One,Airports\n2,B,Two,Boro Zone\n")
    second.write_text("LocationID,Borough,Zone,service_zone\n1,A,Uno,Airports\n")
    loads.load_dimensions(spark, str(first), "rerun_dims", "2024-01-01", "2024-01-01")
    counts = {r.table_name: r.row_count for r in loads.load_dimensions(spark, str(second), "rerun_dims", "2024-01-01", "2024-01-02").collect()}
    assert counts == {"dimlocation": 1, "dimpayment": 6, "dimratecode": 6, "dimtime": 2880}
    assert [r.Zone for r in spark.table("rerun_dims.dimlocation").collect()] == ["Uno"]

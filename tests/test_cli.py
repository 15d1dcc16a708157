from __future__ import annotations

from pathlib import Path

import pytest

from consort.catalog import named_queries
from consort.cli import build_parser, main, settings_from_args
from consort.settings import ReportSettings
from consort.sources.tables import VersionedTable
from consort.streaming.pings import LatestPositions
from tests.fleets import Fleet


@pytest.fixture(scope="module")
def recent(spark, tmp_path_factory) -> str:
    """Write source tables with one pair in the month before the default run date."""
    settings = ReportSettings()
    months = [str(settings.months_later(offset).snapshot_month) for offset in (0, 1)]
    fleet = Fleet().subscribe(1, snapshots=months).subscribe(2, snapshots=months)
    fleet.ping(1, f"{months[0]} 12:00").ping(2, f"{months[0]} 12:30")
    return fleet.write(tmp_path_factory.mktemp("recent"))


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_refresh_uses_default_run_date(spark, recent, tmp_path):
    assert main(["refresh", "--sources", recent, "--target", str(tmp_path)]) == 0
    assert VersionedTable(spark, str(tmp_path)).read().count() == 1


def test_query_applies_cli_settings(spark, recent, tmp_path):
    main(
        [
            "query",
            "pair_report",
            "--sources",
            recent,
            "--band-minutes",
            "29",
            "--target",
            str(tmp_path),
        ]
    )
    assert VersionedTable(spark, str(tmp_path)).read().isEmpty()


def test_omitted_options_use_defaults():
    args = build_parser().parse_args(
        ["query", "pair_report", "--months", "3", "--period-cuts", "15"]
    )
    settings = settings_from_args(args)
    assert (settings.months, list(settings.period_cuts), settings.band_minutes) == (
        3,
        [15],
        60,
    )


def test_invalid_settings_exit_before_reading_sources(capsys):
    with pytest.raises(SystemExit):
        main(["query", "pair_report", "--sources", "nowhere", "--group-size", "1"])
    assert "group_size" in capsys.readouterr().err


def test_invalid_source_schema_is_reported(recent, capsys):
    assert (
        main(
            [
                "query",
                "scan_products",
                "--source",
                f"products={recent}/accounts.parquet",
            ]
        )
        == 1
    )
    assert "group_id is missing" in capsys.readouterr().err


def test_stored_report_monthly_lifecycle(recent, tmp_path, capsys):
    common_args = ["--sources", recent, "--target", str(tmp_path)]
    main(["build", *common_args])
    main(["merge-late", *common_args])
    main(
        [
            "roll-over",
            *common_args,
            "--run-date",
            str(ReportSettings().months_later(1).run_date),
        ]
    )
    assert "kept" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        ["export"],
        ["publish", "--keep", "3"],
        ["clean-positions"],
        ["roll-window"],
        ["merge-snapshots"],
        ["backfill", "--first-run", str(ReportSettings().run_date)],
    ],
    ids=lambda command: command[0],
)
def test_each_job_publishes_to_its_target(recent, tmp_path, command):
    assert main([*command, "--sources", recent, "--target", str(tmp_path)]) == 0
    metadata_glob = (
        "_version.json" if command[0] in ("export", "publish") else "versions/*.json"
    )
    assert list(tmp_path.rglob(metadata_glob)) and list(tmp_path.rglob("part-*"))


def test_published_folder_can_be_audited_and_rolled_back(
    spark, recent, tmp_path, capsys
):
    report_path = str(tmp_path / "report")
    source_args = ["--sources", recent]
    main(["publish", *source_args, "--target", report_path])
    main(["publish", *source_args, "--target", report_path, "--band-minutes", "1"])
    main(["audit", report_path, *source_args, "--target", str(tmp_path / "faults")])
    assert "missing" in capsys.readouterr().out
    for command in ("roll-back", "recover"):
        assert main([command, "--target", report_path]) == 0
    assert spark.read.parquet(report_path).count() == 1


def test_compacts_appended_pings_and_lists_superseded_folder(recent, tmp_path, capsys):
    for command in (["append-pings"], ["compact"], ["superseded", "--keep", "1"]):
        assert main([*command, "--sources", recent, "--target", str(tmp_path)]) == 0
    compact_output, superseded_dir = capsys.readouterr().out.splitlines()
    assert (
        compact_output.endswith(str(ReportSettings().snapshot_month))
        and Path(superseded_dir).is_dir()
    )


def test_stream_processes_available_data_and_stops(spark, recent, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "load.parquet").write_bytes(
        Path(recent, "positions.parquet").read_bytes()
    )
    main(
        [
            "stream",
            "latest-positions",
            "--landing",
            str(landing_dir),
            "--target",
            str(tmp_path),
        ]
    )
    assert LatestPositions(spark, str(tmp_path)).result().count() == 2
    assert not spark.streams.active

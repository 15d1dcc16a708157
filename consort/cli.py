"""Command-line interface for running jobs and queries, manually or from a scheduler."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from consort.catalog import named_queries
from consort.jobs.audit import audit_report
from consort.jobs.backfill import backfill
from consort.jobs.compaction import MAX_FILE_ROWS, PingTable
from consort.jobs.export import export, export_table
from consort.jobs.positions import CleanPositions, PositionWindow
from consort.jobs.refresh import publish_edition, refresh
from consort.jobs.stored_report import StoredReport
from consort.jobs.subscription_state import merge_snapshots
from consort.plans.edition import Edition
from consort.session import build_session
from consort.settings import ReportSettings
from consort.sources.fixed_folder import SnapshotFolder
from consort.sources.readers import table_path
from consort.sources.schemas import SOURCE_NAMES, SchemaError
from consort.sources.tables import VersionedTable, open_table
from consort.streaming.activity import FeedHealth, SimSessions
from consort.streaming.alerts import SeparationAlerts
from consort.streaming.job import StreamJob, read_ping_stream
from consort.streaming.pairs import PairAppendJob
from consort.streaming.pings import LatestPositions, MemberPings
from consort.streaming.report import LiveReport

STREAMING_JOBS: dict[str, Callable[[Edition, str], StreamJob]] = {
    "report": LiveReport,
    "member-pings": MemberPings,
    "pairs": partial(PairAppendJob, live=True),
    "alerts": partial(SeparationAlerts, live=True),
    "latest-positions": lambda edition, folder: LatestPositions(edition.spark, folder),
    "feed-health": lambda edition, folder: FeedHealth(edition.spark, folder),
    "sessions": lambda edition, folder: SimSessions(edition.spark, folder),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30}{_docstring_summary(query)}")
        return 0
    try:
        settings = settings_from_args(args)
    except ValueError as error:
        parser.error(str(error))
    try:
        args.run(Edition(build_session(), _resolve_sources(args), settings), args)
    except SchemaError as error:
        print(f"{parser.prog}: {error}", file=sys.stderr)
        return 1
    return 0


def settings_from_args(args: Namespace) -> ReportSettings:
    """Build report settings from CLI arguments, using defaults for omitted options."""
    options = {
        field.name: getattr(args, field.name) for field in fields(ReportSettings)
    }
    return ReportSettings(
        **{name: value for name, value in options.items() if value is not None}
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(prog="consort", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, run: Callable[[Edition, Namespace], None]
    ) -> ArgumentParser:
        summary = _docstring_summary(run)
        sub = commands.add_parser(name, help=summary, description=summary)
        sub.set_defaults(run=run)
        sub.add_argument(
            "--target", required=run is not _run_query, help="where the result is kept"
        )
        _add_edition_options(sub)
        return sub

    add_command("query", _run_query).add_argument(
        "name", choices=named_queries(), metavar="NAME"
    )
    add_command("refresh", _run_refresh).add_argument(
        "--strict",
        action="store_true",
        help="fail if a kept latitude is beyond 90 degrees",
    )
    for name, run in (("publish", _publish), ("superseded", _run_superseded)):
        add_command(name, run).add_argument(
            "--keep", type=int, default=2, help="versions to keep"
        )
    add_command("recover", _run_recover)
    add_command("roll-back", _run_rollback)
    add_command("audit", _run_audit).add_argument(
        "stored", help="the report's path or catalog name"
    )
    add_command("append-pings", _run_append_pings)
    add_command("compact", _run_compact).add_argument(
        "--file-rows", type=int, default=MAX_FILE_ROWS
    )
    backfill_cmd = add_command("backfill", _run_backfill)
    backfill_cmd.add_argument(
        "--first-run", type=date.fromisoformat, required=True, metavar="DATE"
    )
    backfill_cmd.add_argument(
        "--redo", action="store_true", help="replace finished editions too"
    )
    add_command("build", _run_build)
    add_command("merge-late", _run_merge_late)
    add_command("roll-over", _run_rollover)
    add_command("export", _run_export)
    add_command("clean-positions", _run_clean_positions)
    add_command("roll-window", _run_roll_window)
    add_command("merge-snapshots", _run_merge_snapshots)
    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("job", choices=STREAMING_JOBS)
    stream_cmd.add_argument(
        "--landing", required=True, help="the folder that receives the loads"
    )
    mode_group = stream_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '10 minutes'"
    )
    mode_group.add_argument(
        "--finish", action="store_true", help="no more pings will come"
    )
    return parser


def _add_edition_options(parser: ArgumentParser) -> None:
    source_group = parser.add_argument_group("sources")
    source_group.add_argument(
        "--sources", metavar="FOLDER", help="a folder that holds TABLE.parquet"
    )
    source_group.add_argument(
        "--source",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="TABLE=LOCATION",
        help="one table's own path or catalog name",
    )
    settings_group = parser.add_argument_group("report settings")
    settings_group.add_argument(
        "--run-date", type=date.fromisoformat, help="default: today, in UTC"
    )
    settings_group.add_argument("--months", type=int, help="complete months to cover")
    settings_group.add_argument(
        "--period-cuts", type=int, nargs="*", help="the periods' last days"
    )
    settings_group.add_argument(
        "--group-size", type=int, help="SIM rows that make a group qualify"
    )
    settings_group.add_argument("--status", help="the subscription status that counts")
    settings_group.add_argument(
        "--plan-token", help="text that a plan's name must contain"
    )
    settings_group.add_argument(
        "--band-minutes", type=int, help="greatest gap within a pair"
    )
    settings_group.add_argument(
        "--together-miles", type=float, help="together up to this distance"
    )
    settings_group.add_argument(
        "--far-miles", type=float, help="separated beyond this distance"
    )


def _parse_table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in SOURCE_NAMES or not location:
        raise ArgumentTypeError(
            f"expected TABLE=LOCATION with one of {', '.join(SOURCE_NAMES)}"
        )
    return table, location


def _resolve_sources(args: Namespace) -> dict[str, str]:
    defaults = {
        table: table_path(args.sources, table) for table in SOURCE_NAMES if args.sources
    }
    return defaults | dict(args.source)


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _run_query(edition: Edition, args: Namespace) -> None:
    """Run a named query and write the result to the target, or show its first rows."""
    query = named_queries()[args.name]
    takes_settings = "settings" in inspect.signature(query).parameters
    options = {"settings": edition.settings} if takes_settings else {}
    result = query(edition.spark, edition.sources, **options)
    if args.target:
        open_table(edition.spark, args.target).replace(result)
    else:
        result.show(truncate=40)


def _run_refresh(edition: Edition, args: Namespace) -> None:
    """Rebuild the report and replace the published table."""
    refresh(edition.spark, edition.sources, args.target, edition.settings, args.strict)


def _publish(edition: Edition, args: Namespace) -> None:
    """Publish the edition as Parquet to a snapshot folder and print the expired versions."""
    folder = SnapshotFolder(edition.spark, args.target, args.keep)
    for path in publish_edition(
        edition.spark, edition.sources, folder, edition.settings
    ):
        print(path)


def _run_superseded(edition: Edition, args: Namespace) -> None:
    """Print a table's expired data folders, or the cleanup SQL for a catalog table."""
    for expired in open_table(edition.spark, args.target).superseded(args.keep):
        print(expired)


def _run_recover(edition: Edition, args: Namespace) -> None:
    """Restore a snapshot folder after a run was killed while swapping editions."""
    print(
        "restored"
        if SnapshotFolder(edition.spark, args.target).recover()
        else "nothing to restore"
    )


def _run_rollback(edition: Edition, args: Namespace) -> None:
    """Roll back a snapshot folder to the previous edition."""
    SnapshotFolder(edition.spark, args.target).roll_back()


def _run_audit(edition: Edition, args: Namespace) -> None:
    """Validate a stored report against the sources and write the failures to the target."""
    results = audit_report(
        edition.spark, edition.sources, args.stored, args.target, edition.settings
    )
    results.groupBy("finding").count().show()


def _run_append_pings(edition: Edition, args: Namespace) -> None:
    """Append the source pings to a raw ping table partitioned by month."""
    PingTable(edition.spark, args.target).append(edition.loaded_positions)


def _run_compact(edition: Edition, args: Namespace) -> None:
    """Compact ping table partitions that have new rows into a few files sorted by time."""
    _report("months", PingTable(edition.spark, args.target).compact(args.file_rows))


def _run_backfill(edition: Edition, args: Namespace) -> None:
    """Backfill a history table with monthly editions from the first run through the run date."""
    spark, settings = edition.spark, edition.settings
    first, last = args.first_run, settings.run_date
    written = backfill(
        spark, edition.sources, args.target, first, last, settings, args.redo
    )
    _report("editions", written)


def _run_build(edition: Edition, args: Namespace) -> None:
    """Build a stored report that merge-late and roll-over can update incrementally."""
    StoredReport(edition.spark, args.target).build(edition)


def _run_merge_late(edition: Edition, args: Namespace) -> None:
    """Merge the pings loaded since the last run into the stored report."""
    _report(
        "load days", StoredReport(edition.spark, args.target).merge_late_pings(edition)
    )


def _run_rollover(edition: Edition, args: Namespace) -> None:
    """Advance the stored report by one month."""
    change_log = StoredReport(edition.spark, args.target).roll_over(edition)
    change_log.groupBy("change_type").count().show()


def _run_export(edition: Edition, args: Namespace) -> None:
    """Export the labelled report as CSV partitioned by month and print the expired versions."""
    export(edition, args.target)
    for path in export_table(edition.spark, args.target).reclaim():
        print(path)


def _run_clean_positions(edition: Edition, args: Namespace) -> None:
    """Load the raw pings into a table of clean fixes and a quarantine table."""
    CleanPositions(edition.spark, args.target).load(edition.loaded_positions)


def _run_roll_window(edition: Edition, args: Namespace) -> None:
    """Advance the rolling window of raw pings to the run date."""
    PositionWindow(edition.spark, args.target).roll(
        edition.loaded_positions, edition.settings
    )


def _run_merge_snapshots(edition: Edition, args: Namespace) -> None:
    """Merge new monthly snapshots into the current-state table of subscription instances."""
    table = VersionedTable(edition.spark, args.target)
    _report("months", merge_snapshots(edition.subscriptions, table))


def _run_stream(edition: Edition, args: Namespace) -> None:
    """Run a streaming job on the landing folder, either until caught up or continuously."""
    job = STREAMING_JOBS[args.job](edition, args.target)
    pings = read_ping_stream(edition.spark, args.landing)
    if args.every:
        job.start(pings, processingTime=args.every)
        edition.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(pings)
    if args.finish:
        job.finish()


def _report(label: str, written: Sequence[object]) -> None:
    print(f"{label} written: {', '.join(map(str, written)) or 'none'}")

"""Incremental maintenance of a stored report: late-arriving pings and monthly rollover."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, nullif, when

from consort.functions.times import midnight, utc_date
from consort.operators.changes import compare_versions
from consort.operators.loads import changed_days, daily_checksums, loaded_before
from consort.operators.lookups import Lookup
from consort.operators.nearby import within_reach
from consort.operators.pairing import GROUP_PERIOD_KEYS, PAIR_COLUMNS
from consort.operators.periods import label_periods
from consort.operators.ranking import top_n_per_key
from consort.operators.representative import pair_sort_order
from consort.plans.edition import Edition
from consort.settings import ReportSettings
from consort.sources.readers import Sources
from consort.sources.schemas import SIM
from consort.sources.scratch import checkpointed, new_scratch_path
from consort.sources.tables import VersionedTable

# Load date assigned to pings with a null load timestamp.
DEFAULT_LOAD_DATE = date(1970, 1, 1)


def get_distinct_months(df: DataFrame) -> list[date]:
    """Return the distinct values of the ``month`` column."""
    return df.agg(collect_set("month")).first()[0]


def upsert_best_pairs(
    table: VersionedTable,
    candidates: DataFrame,
    months: Collection[date],
    **progress: Any,
) -> None:
    """Upsert candidate pairs, keeping the best-ranked pair for each group-period.

    Only ``months`` are rewritten, so they must cover all candidates. Ties keep the stored pair,
    which makes the upsert idempotent.
    """
    all_pairs = candidates.withColumn("is_new", lit(True))
    if table.exists():
        all_pairs = (
            table.read(months).withColumn("is_new", lit(False)).unionByName(all_pairs)
        )
    best_pairs = top_n_per_key(
        all_pairs, GROUP_PERIOD_KEYS, [*pair_sort_order(), "is_new"]
    )
    table.update(best_pairs.drop("is_new"), drop_months=months, **progress)


class StoredReport:
    """Persisted representative pairs and the state needed to update them incrementally.

    Attributes:
        rows: The pairs. ``changed_on`` is the load date of the late pings that last changed a row.
        members: The membership snapshot used to compute each edition.
        changes: The row-level change log of each monthly rollover.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.rows = VersionedTable(spark, f"{path}/rows", month="month")
        self.members = VersionedTable(spark, f"{path}/members", month="run_month")
        self.changes = VersionedTable(spark, f"{path}/changes", month="run_month")

    def build(self, edition: Edition, as_loaded_on: date | None = None) -> None:
        """Build the full table from all pings, or only those loaded before ``as_loaded_on``."""
        positions = edition.loaded_positions
        if as_loaded_on:
            positions = positions.where(loaded_before(midnight(as_loaded_on)))
        self._store_members(edition)
        self.rows.replace(
            _with_changed_on(edition.choose_pairs(edition.tag(positions)), None),
            run_month=str(edition.settings.run_month),
            rules=_get_compatibility_settings(edition.settings),
            applied=daily_checksums(positions, _load_date()),
        )

    def merge_late_pings(self, edition: Edition) -> list[date]:
        """Merge pings added since the last run, one batch per load date, oldest first.

        A date is pending if its row count or checksum differs from the recorded value, so pings
        with incorrect load timestamps are still detected. Pings with no load timestamp are batched
        under ``DEFAULT_LOAD_DATE`` and leave ``changed_on`` null. Each batch is compared only with
        stored members' pings that fall within its time band.

        Returns:
            The pending dates that had member pings. Each is committed together with its rows.
        """
        settings = edition.settings
        positions = edition.loaded_positions
        load_date = _load_date()
        self._expect_edition(settings)
        checksums = daily_checksums(positions, load_date)
        applied = self.rows.progress().get("applied", {})
        is_pending = load_date.cast("string").isin(changed_days(checksums, applied))

        members = Lookup(self._stored_members(settings.run_month))
        pings = members.join_to(label_periods(positions, settings))
        late_pings = checkpointed(
            pings.where(is_pending).withColumn("batch", load_date)
        )
        nearby_pings = within_reach(pings, late_pings, settings.band_minutes, ["batch"])
        available_pings = nearby_pings.where(~is_pending | (load_date <= col("batch")))
        candidates = edition.choose_pairs(
            available_pings, [*GROUP_PERIOD_KEYS, "batch"]
        )
        candidates = candidates.withColumn(
            "changed_on", nullif("batch", lit(DEFAULT_LOAD_DATE))
        )
        candidates = checkpointed(candidates)

        batches = sorted(
            late_pings.groupBy("batch").agg(collect_set("month")).collect()
        )
        for batch_date, months in batches:
            applied = applied | {str(batch_date): checksums[str(batch_date)]}
            batch_candidates = candidates.where(col("batch") == batch_date).drop(
                "batch"
            )
            upsert_best_pairs(self.rows, batch_candidates, months, applied=applied)
        if applied != checksums:
            self.rows.record(applied=checksums)
        return [batch_date for batch_date, _ in batches]

    def roll_over(self, edition: Edition) -> DataFrame:
        """Advance the table from the previous month's edition and return the change log.

        The report rows are committed last, so an interrupted run is safe to retry. Once the
        rollover is complete, further calls only return the stored change log.
        """
        run_month = edition.settings.run_month
        if self.rows.progress().get("run_month") != str(run_month):
            self._expect_edition(edition.settings.months_later(-1))
            change_log = self._change_log(edition).withColumn(
                "run_month", lit(run_month)
            )
            self.changes.update(change_log, drop_months=[run_month])
            self._store_members(edition)

            change_log = self.changes.read([run_month])
            change_type = col("change_type")
            changed_months = get_distinct_months(
                change_log.where(change_type != "kept")
            )
            pairs = change_log.where(
                col("month").isin(changed_months) & (change_type != "deleted")
            )
            pairs = pairs.drop("change_type", "run_month")
            self.rows.update(
                pairs, drop_months=changed_months, run_month=str(run_month)
            )
        return self.changes.read([run_month]).drop("run_month", "changed_on")

    def _change_log(self, edition: Edition) -> DataFrame:
        settings = edition.settings
        old_members = self._stored_members(settings.snapshot_month)
        member_counts = (
            old_members.unionByName(edition.members.rows)
            .groupBy("group_id", SIM)
            .count()
        )
        member_diff = member_counts.where(col("count") == 1)
        changed_groups = Lookup(
            member_diff.select("group_id", lit(True).alias("changed")).distinct()
        )

        pings = changed_groups.join_to(edition.tagged, ["group_id"], "left")
        affected_pings = pings.where(
            col("changed") | (col("month") == settings.snapshot_month)
        )
        old_pairs = self.rows.read()
        unexpired_pairs = old_pairs.where(col("month") >= settings.first_month)
        reused_pairs = unexpired_pairs.join(changed_groups.rows, "group_id", "anti")
        new_pairs = reused_pairs.unionByName(
            _with_changed_on(edition.choose_pairs(affected_pings), None)
        )

        is_upserted = col("change_type").isin("inserted", "updated")
        return (
            compare_versions(old_pairs, new_pairs, GROUP_PERIOD_KEYS, PAIR_COLUMNS)
            .withColumn("row", when(is_upserted, col("new")).otherwise(col("old")))
            .select(*GROUP_PERIOD_KEYS, "row.*", "change_type")
        )

    def _store_members(self, edition: Edition) -> None:
        # The products source has no history, so past membership cannot be reconstructed later.
        run_month = edition.settings.run_month
        members = edition.members.rows.withColumn("run_month", lit(run_month))
        self.members.update(members, drop_months=[run_month])

    def _stored_members(self, run_month: date) -> DataFrame:
        return self.members.read([run_month]).drop("run_month")

    def _expect_edition(self, settings: ReportSettings) -> None:
        expected = str(settings.run_month), _get_compatibility_settings(settings)
        stored = tuple(map(self.rows.progress().get, ("run_month", "rules")))
        if stored != expected:
            raise ValueError(
                f"expected the stored edition {expected}, but found {stored}"
            )


def report_incremental_merge(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Build the report as of the 1st of the month, then merge in each later day's pings."""
    settings = settings or ReportSettings()
    edition = Edition(spark, sources, settings)
    report = StoredReport(spark, new_scratch_path(spark, "stored-report"))
    report.build(edition, as_loaded_on=settings.run_month)
    report.merge_late_pings(edition)
    return report.rows.read()


def report_month_rollover(
    spark: SparkSession, sources: Sources, settings: ReportSettings | None = None
) -> DataFrame:
    """Build the previous month's report, roll it over and return the row-level change log."""
    settings = settings or ReportSettings()
    report = StoredReport(spark, new_scratch_path(spark, "stored-report"))
    report.build(Edition(spark, sources, settings.months_later(-1)))
    return report.roll_over(Edition(spark, sources, settings))


def _load_date() -> Column:
    return coalesce(utc_date("loaded_at"), lit(DEFAULT_LOAD_DATE))


def _with_changed_on(pairs: DataFrame, changed_on: date | None) -> DataFrame:
    return pairs.withColumn("changed_on", lit(changed_on).cast("date"))


def _get_compatibility_settings(settings: ReportSettings) -> dict[str, Any]:
    """Return the settings that must match for stored rows to be reusable."""
    cuts = list(settings.period_cuts)
    return {
        "months": settings.months,
        "period_cuts": cuts,
        "band_minutes": settings.band_minutes,
    }

"""Pipeline stages for one report run, shared by all downstream queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from consort.functions.geo import is_valid, position_from_columns
from consort.operators import membership
from consort.operators.fixes import fixes_in_order
from consort.operators.lookups import Lookup
from consort.operators.pairing import (
    GROUP_PERIOD_KEYS,
    PING_COLUMNS,
    band_join,
    bracket,
    find_bursting_sims,
    with_gap_and_miles,
    with_salt_buckets,
)
from consort.operators.periods import PERIOD_KEYS, label_periods
from consort.operators.representative import representative_pairs
from consort.operators.sequences import Sequences
from consort.operators.skew import HotKeys, Sampler, draw
from consort.settings import ReportSettings
from consort.sources.readers import Sources, read_loaded_positions, read_source
from consort.sources.schemas import SIM, SIM_NAME, TIME
from consort.sources.scratch import staged


@dataclass(eq=False)
class Edition:
    """The report's pipeline stages for one run date. Sources are read lazily on first use.

    Attributes:
        settings: Report settings. Defaults to the standard rules as of today.
        text_ids: Accept pings with a string ``accessid``. It must then match a member's name
            exactly, and is ordered by code point. Supported by the stages up to ``report``.
    """

    spark: SparkSession
    sources: Sources
    settings: ReportSettings | None = None
    text_ids: bool = False

    def __post_init__(self) -> None:
        self.settings = self.settings or ReportSettings()

    @cached_property
    def subscriptions(self) -> DataFrame:
        """All monthly subscription snapshots."""
        return read_source(self.spark, self.sources, "subscriptions")

    @cached_property
    def products(self) -> DataFrame:
        """The product attributes of every instance."""
        return read_source(self.spark, self.sources, "products")

    @cached_property
    def accounts(self) -> DataFrame:
        """The known account ids."""
        return read_source(self.spark, self.sources, "accounts")

    @cached_property
    def positions(self) -> DataFrame:
        """All pings."""
        return read_source(
            self.spark, self.sources, "positions", text_ids=self.text_ids
        )

    @cached_property
    def loaded_positions(self) -> DataFrame:
        """All pings, with their load timestamps."""
        return read_loaded_positions(self.spark, self.sources)

    @cached_property
    def customers(self) -> DataFrame:
        """One row per account, with its customer name."""
        accounts = read_source(self.spark, self.sources, "accounts", "customer_name")
        return membership.customer_names(accounts)

    @cached_property
    def last_month_subscriptions(self) -> DataFrame:
        """The subscription rows of the snapshot month."""
        start = self.settings.snapshot_month
        end = self.settings.run_month
        return membership.filter_months(self.subscriptions, start, end)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Last month's active rows on covered plans, with duplicates counted in ``copies``."""
        subscriptions = self.last_month_subscriptions
        return membership.counted_active_rows(
            subscriptions, self.products, self.settings
        )

    @cached_property
    def all_snapshots(self) -> DataFrame:
        """Like ``snapshot``, but for every month in the subscriptions table."""
        return membership.counted_active_rows(
            self.subscriptions, self.products, self.settings
        )

    @cached_property
    def combinations(self) -> DataFrame:
        """The attribute combinations with exactly ``group_size`` SIM rows."""
        return membership.combinations_of_size(self.snapshot, self.settings.group_size)

    @cached_property
    def member_rows(self) -> DataFrame:
        """The snapshot rows of qualifying groups and known accounts, installed or not."""
        return membership.qualifying_rows(
            self.snapshot, self.accounts, self.settings.group_size
        )

    @cached_property
    def member_names(self) -> DataFrame:
        """The installed members, keyed by group and SIM name."""
        return membership.installed_sim_names(self.member_rows)

    @cached_property
    def members(self) -> Lookup:
        """The installed members that can be joined to pings, keyed by group and ``accessid``."""
        if self.text_ids and dict(self.positions.dtypes)[SIM] == "string":
            return Lookup(self.member_names.withColumnRenamed(SIM_NAME, SIM))
        return Lookup(membership.installed_sims(self.member_rows))

    @cached_property
    def matches(self) -> Lookup:
        """The members with their pairing assignments for the band join."""
        return Lookup(self.matches_among(self.members.rows))

    @cached_property
    def pings(self) -> DataFrame:
        """The pings in the report months, labelled with month and period."""
        return label_periods(self.positions, self.settings)

    @cached_property
    def tagged(self) -> DataFrame:
        """The pings in the report months, with one row per group that the SIM belongs to."""
        return self.tag(self.positions, self._stored_draw).select(
            "group_id", *PING_COLUMNS, *PERIOD_KEYS
        )

    @cached_property
    def tagged_with_loads(self) -> DataFrame:
        """Like ``tagged``, but with each ping's load timestamp."""
        return self.tag(self.loaded_positions, self._stored_draw)

    @cached_property
    def report(self) -> DataFrame:
        """The representative pair for each group and period."""
        band_minutes = self.settings.band_minutes
        return representative_pairs(
            self.tagged, GROUP_PERIOD_KEYS, band_minutes, self._draw_tagged
        )

    @cached_property
    def pairs(self) -> DataFrame:
        """All distinct pairs within the time band, higher SIM first, with time gap and distance."""
        return self.distinct_pairs(self.pings, self.matches)

    @cached_property
    def located_pairs(self) -> DataFrame:
        """The distinct pairs with two valid positions, and therefore a distance."""
        return self.distinct_pairs(
            self.pings.where(is_valid(position_from_columns())), self.matches
        )

    def member_fixes_by(self, *keys: str) -> Sequences:
        """Return the members' cleaned fixes, one row per fix and group, ordered by time per key."""
        return fixes_in_order(self.tagged_with_loads, keys, self._draw_tagged)

    def matches_among(self, members: DataFrame) -> DataFrame:
        """Build pairing assignments for the given members, with salt buckets for hot SIMs."""
        return with_salt_buckets(bracket(members), self._busy_sims)

    def tag(self, positions: DataFrame, probe: Sampler | None = None) -> DataFrame:
        """Filter pings to this run's months and members, adding group, month and period."""
        return self.members.join_to(
            label_periods(positions, self.settings), probe=probe
        )

    def choose_pairs(
        self, tagged_pings: DataFrame, keys: Sequence[str] = GROUP_PERIOD_KEYS
    ) -> DataFrame:
        """Select the representative pair for each key from the given tagged pings."""
        return representative_pairs(tagged_pings, keys, self.settings.band_minutes)

    def report_of(self, period_filter: Column) -> DataFrame:
        """Build the report for a time predicate, which must select whole periods.

        All partial reports from the same ``Edition`` reuse one sample of the pings.
        """

        def sample_tagged_pings(share: float) -> DataFrame:
            return self.members.join_to(self._stored_draw(share).where(period_filter))

        band_minutes = self.settings.band_minutes
        return representative_pairs(
            self.tagged.where(period_filter),
            GROUP_PERIOD_KEYS,
            band_minutes,
            sample_tagged_pings,
        )

    def distinct_pairs(self, pings: DataFrame, matches: Lookup) -> DataFrame:
        """Return the distinct pairs of the given labelled pings, with time gap and distance."""
        matched_pings = matches.join_to(pings, probe=self._draw_pings)
        band_minutes = self.settings.band_minutes
        return with_gap_and_miles(
            band_join(matched_pings, GROUP_PERIOD_KEYS, band_minutes, distinct=True)
        )

    @cached_property
    def _busy_sims(self) -> HotKeys | None:
        return find_bursting_sims(self.pings, self.settings.band_minutes)

    def _draw_pings(self, share: float) -> DataFrame:
        """Sample a fraction of the source pings for hot SIM detection."""
        return draw(self.pings, share)

    @cached_property
    def _stored_draw(self) -> Sampler:
        """A sampler that materializes each ping sample once, to avoid repeated source scans."""
        return cache(
            lambda share: staged(
                self._draw_pings(share).select(SIM, TIME, *PERIOD_KEYS)
            )
        )

    def _draw_tagged(self, share: float) -> DataFrame:
        # Sample before the join so that hot key detection never shuffles all pings.
        sampler = self._draw_pings if self.members.is_small else self._stored_draw
        return self.members.join_to(sampler(share))

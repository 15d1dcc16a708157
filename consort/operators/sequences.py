"""Skew-tolerant ordered window operations per key, such as finding a SIM's previous fix.

A plain window sorts all rows of a key in one task. :class:`Sequences` does the same for regular
keys, but range-partitions *hot* keys on the ordering column into *slices* of roughly equal size.
Their windows run per key and slice, and a second, small window over one summary row per slice
carries values across slice boundaries. The results are identical to a plain window regardless of
the split points, and regular keys incur none of the overhead of hot keys.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    flatten,
    get,
    isnull,
    lag,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from consort.operators.ranking import top_n_per_key
from consort.operators.skew import Sampler, find_hot_keys
from consort.sources.scratch import checkpointed

_SLICE = "_slice"
_VALUE = "_value"


@dataclass(frozen=True, eq=False)
class Sequences:
    """A DataFrame viewed as one ordered sequence of rows per key. Create it with :meth:`of`.

    Attributes:
        calm: Rows of regular keys, each of which fits in one task.
        busy: Rows of hot keys with their slice id, or None if there are no hot keys.
    """

    keys: list[str]
    order: list[str]
    calm: DataFrame
    busy: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        *order: str,
        probe: Sampler | None = None,
    ) -> Sequences:
        """Detect the hot keys in ``df`` and range-partition their rows into slices.

        Args:
            keys: Columns that identify a sequence. They must not be null.
            order: Ascending sort columns. The first must be a non-null number or timestamp; rows
                that tie on it always fall in the same slice.
            probe: Sampler for hot key detection, passed to :func:`find_hot_keys`.
        """
        hot_keys = find_hot_keys(df, keys, order[0], probe)
        if hot_keys is None:
            return cls(list(keys), list(order), df)
        splits = [-math.inf, *hot_keys.cuts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol=_VALUE, outputCol=_SLICE)
        hot_df = df.where(hot_keys.condition).withColumn(
            _VALUE, col(order[0]).cast("double")
        )
        sliced_df = bucketizer.transform(hot_df).withColumn(
            _SLICE, col(_SLICE).cast("int")
        )
        return cls(
            list(keys),
            list(order),
            df.where(~hot_keys.condition),
            sliced_df.drop(_VALUE),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including every column added so far."""
        return (
            self.calm
            if self.busy is None
            else self.calm.unionByName(self.busy.drop(_SLICE))
        )

    @property
    def slice_keys(self) -> list[str]:
        """The columns of :attr:`busy` that identify one slice of one key."""
        return [*self.keys, _SLICE]

    def per_piece(
        self, transform: Callable[[DataFrame, list[str]], DataFrame]
    ) -> Sequences:
        """Apply a transform that is local to one window partition: a regular key or one slice.

        The transform receives the DataFrame and its partition key columns.
        """
        hot_df = None if self.busy is None else transform(self.busy, self.slice_keys)
        return replace(self, calm=transform(self.calm, self.keys), busy=hot_df)

    def with_columns(self, **columns: Column) -> Sequences:
        """Add or replace columns."""
        return self.per_piece(lambda df, _: df.withColumns(columns))

    def drop(self, *names: str) -> Sequences:
        """Remove columns."""
        return self.per_piece(lambda df, _: df.drop(*names))

    def where(self, condition: Column) -> Sequences:
        """Keep the rows that satisfy ``condition``."""
        return self.per_piece(lambda df, _: df.where(condition))

    def without_ties(self, tie_breakers: Sequence[Column]) -> Sequences:
        """Deduplicate on the key and order columns, keeping the first row by ``tie_breakers``.

        For regular keys this shares its shuffle and sort with subsequent steps. Hot keys are
        pruned before their shuffle, because slicing cannot split a large set of duplicates.
        """
        window = Window.partitionBy(*self.keys).orderBy(*self.order, *tie_breakers)
        matches_previous = [
            lag(name).over(window).eqNullSafe(col(name)) for name in self.order
        ]
        regular_df = self.calm.withColumn(
            "_first", ~reduce(operator.and_, matches_previous)
        ).where("_first")
        hot_df = self.busy
        if hot_df is not None:
            hot_df = top_n_per_key(hot_df, [*self.keys, *self.order], tie_breakers)
        return replace(self, calm=regular_df.drop("_first"), busy=hot_df)

    def neighbours(self, value: Column, **offsets: int) -> Sequences:
        """Add a lag or lead of ``value`` within each key for every named offset, ignoring nulls.

        An offset of -1 is the nearest preceding non-null value, 2 is the second following one,
        and so on. The column is null if there is no such value.
        """
        materialized = self._with_busy_rows_stored()
        return materialized._with_neighbours(materialized, value, offsets)

    def spread(self, name: str, value: Column, backwards: bool = False) -> Sequences:
        """Add ``value`` with its nulls forward-filled, or back-filled if ``backwards`` is set.

        To label runs of rows, set a value only on the first row of each run.
        """
        nearest = self.neighbours(value, **{name: 1 if backwards else -1})
        return nearest.with_columns(**{name: coalesce(value, name)})

    def spread_both_ways(
        self, forwards: tuple[str, Column], backwards: tuple[str, Column]
    ) -> Sequences:
        """Apply :meth:`spread` in each direction, checkpointing the hot-key rows only once."""
        result = materialized = self._with_busy_rows_stored()
        for (name, value), offset in ((forwards, -1), (backwards, 1)):
            result = result._with_neighbours(materialized, value, {name: offset})
            result = result.with_columns(**{name: coalesce(value, name)})
        return result

    def running_total(
        self, weight: Column, running_column: str, total_column: str
    ) -> Sequences:
        """Add each key's inclusive running sum and total of a non-null integer ``weight``."""

        def add_local_sums(df: DataFrame, partition_keys: list[str]) -> DataFrame:
            window = self._window(partition_keys)
            weight_sum = F.sum(weight)
            frames = {
                running_column: _frame_up_to(window, 0),
                total_column: _unbounded_frame(window),
            }
            return df.withColumns(
                {name: weight_sum.over(frame) for name, frame in frames.items()}
            )

        materialized = self._with_busy_rows_stored()
        result = materialized.per_piece(add_local_sums)
        if materialized.busy is None:
            return result

        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        slice_sums = materialized.busy.groupBy(self.slice_keys).agg(
            F.sum(weight).alias(_VALUE)
        )
        slice_offsets = slice_sums.select(
            *self.slice_keys,
            coalesce(
                F.sum(_VALUE).over(_frame_up_to(summary_window, -1)), lit(0)
            ).alias("_before"),
            F.sum(_VALUE).over(_unbounded_frame(summary_window)).alias(total_column),
        )
        hot_df = result.busy.drop(total_column).join(slice_offsets, self.slice_keys)
        hot_df = hot_df.withColumn(
            running_column, col(running_column) + col("_before")
        ).drop("_before")
        return replace(result, busy=hot_df)

    def _window(self, partition_keys: list[str]) -> WindowSpec:
        return Window.partitionBy(*partition_keys).orderBy(*self.order)

    def _with_busy_rows_stored(self) -> Sequences:
        """Checkpoint hot-key rows. Cross-slice steps reread them, which compounds when chained."""
        return (
            self if self.busy is None else replace(self, busy=checkpointed(self.busy))
        )

    def _with_neighbours(
        self, materialized: Sequences, value: Column, offsets: dict[str, int]
    ) -> Sequences:
        """Add lag and lead columns, reading slice boundary values from ``materialized``.

        ``materialized`` must hold the same rows, but may have fewer columns.
        """

        def add_local_neighbours(df: DataFrame, partition_keys: list[str]) -> DataFrame:
            window = self._window(partition_keys)
            columns = {
                name: _non_null_at(offset).over(window)
                for name, offset in offsets.items()
            }
            return df.withColumns(columns)

        result = self.with_columns(**{_VALUE: value}).per_piece(add_local_neighbours)
        boundary_source = materialized.with_columns(**{_VALUE: value})
        hot_df = result.busy
        for is_lead in (False, True):
            abs_offsets = {
                name: abs(offset)
                for name, offset in offsets.items()
                if (offset > 0) == is_lead
            }
            if abs_offsets and hot_df is not None:
                hot_df = boundary_source._look_across_slices(
                    hot_df, abs_offsets, is_lead
                )
        return replace(result, busy=hot_df).drop(_VALUE)

    def _look_across_slices(
        self, df: DataFrame, abs_offsets: dict[str, int], is_lead: bool
    ) -> DataFrame:
        """Fill in the lag or lead values that fall outside a row's own slice."""
        max_offset = max(abs_offsets.values())
        window = self._window(self.slice_keys)
        # Count the non-null values between a row and the slice boundary. If the neighbour at
        # offset 1 is missing, there are none.
        local_count = lit(0)
        if max_offset > 1:
            local_count = count(_VALUE).over(_frame_up_to(window, 0 if is_lead else -1))
            if is_lead:
                local_count = count(_VALUE).over(_unbounded_frame(window)) - local_count
        filled_columns = {
            name: coalesce(name, get("_beyond", offset - 1 - col("_passed")))
            for name, offset in abs_offsets.items()
        }
        return (
            df.withColumn("_passed", local_count.cast("int"))
            .join(self._beyond(max_offset, is_lead), self.slice_keys)
            .withColumns(filled_columns)
            .drop("_passed", "_beyond")
        )

    def _beyond(self, max_offset: int, is_lead: bool) -> DataFrame:
        """Return up to ``max_offset`` non-null values before or after each slice, nearest first."""
        direction = asc if is_lead else desc
        sort_order = [isnull(_VALUE), *map(direction, self.order)]
        row_number = F.row_number().over(
            Window.partitionBy(*self.slice_keys).orderBy(*sort_order)
        )
        values = array_compact(
            sort_array(collect_list(struct("_depth", _VALUE)))[_VALUE]
        )
        boundary_df = (
            self.busy.withColumn("_depth", row_number)
            .where(col("_depth") <= max_offset)
            .groupBy(self.slice_keys)
            .agg(when(size(values) > 0, values).alias(_VALUE))
        )
        # Slices with only nulls are skipped, so reading the next ``max_offset`` slices is enough.
        summary_window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE))
        adjacent_values = array(
            *[_non_null_at(i + 1).over(summary_window) for i in range(max_offset)]
        )
        nearest_values = F.slice(flatten(array_compact("_ahead")), 1, max_offset).alias(
            "_beyond"
        )
        return boundary_df.withColumn("_ahead", adjacent_values).select(
            *self.slice_keys, nearest_values
        )


def _non_null_at(offset: int) -> Column:
    return expr(
        f"{'lead' if offset > 0 else 'lag'}({_VALUE}, {abs(offset)}) IGNORE NULLS"
    )


def _frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return _frame_up_to(window, Window.unboundedFollowing)

"""Distributed lookup of texts' keys in an arbitrarily large table of random 64-bit keys.

Texts are partitioned into *blocks* and the table into *shards*, each sized to fit in one task. A
block requests each distinct key only once, so common words do not cause skew. Responses contain
only values, because the block can recompute the corresponding keys from its own texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from consort.llm.batches import chunks
from consort.llm.columns import digest, text_or_empty
from consort.llm.key_filters import KeyPredicate, build_bloom_filter
from consort.llm.key_runs import distinct_keys
from consort.llm.packing import (
    group_by_shard,
    choose_num_shards,
    pack_columns,
    unpack_numbers,
)
from consort.sources.scratch import staged

_BLOCK_BYTES = 8 << 20
_RUN_BYTES = 1 << 19
_BYTES_PER_ROW = 64
_SHARD_KEYS = 1 << 19

# Requests and responses are larger than their texts, so only one wave is on disk at a time.
_TASK_WAVES = 2


class KeyOccurrences(NamedTuple):
    """Key occurrences in a batch of texts, ordered by text.

    Attributes:
        kind: Zero-based index of the per-text sum that these keys contribute to.
        counts: Number of occurrences in each text.
        keys: The key of each occurrence, or the distinct keys if ``ids`` is set.
        ids: Index into ``keys`` for each occurrence.
    """

    kind: int
    counts: np.ndarray
    keys: np.ndarray
    ids: np.ndarray | None = None


# Yields the key occurrences of a batch of texts, in any number of parts. Every key in the table
# passes the given predicate, so keys that fail it need not be emitted or even computed.
KeyExtractor = Callable[[pa.Array, KeyPredicate], Iterator[KeyOccurrences]]


def sum_per_text(
    docs: DataFrame, table: DataFrame, uses: KeyExtractor, kinds: int, spread_by: str
) -> DataFrame:
    """Count each text's key occurrences and lookup hits, and sum the matched values.

    The table is never broadcast, so the query plan does not depend on its size.

    Args:
        table: A materialized table with unique longs in ``key`` and non-NaN doubles in ``value``.
        spread_by: A salt column that differs between duplicates of a text, such as their id.

    Returns:
        The text digest as ``key``, with ``uses_<kind>``, ``hits_<kind>`` and ``sum_<kind>``.
    """
    spark = docs.sparkSession
    text = text_or_empty("text")
    fields = ", ".join(
        f"uses_{n} long, hits_{n} long, sum_{n} double" for n in range(kinds)
    )
    row_bytes = coalesce(octet_length("text"), lit(0)) + _BYTES_PER_ROW
    text_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
    num_waves = min(math.ceil(text_bytes / _BLOCK_BYTES), _TASK_WAVES)
    num_blocks = choose_num_shards(spark, text_bytes / num_waves / _BLOCK_BYTES)
    # Use at least as many shards as blocks, so each gets at most about one block's requests.
    num_shards = max(choose_num_shards(spark, table.count() / _SHARD_KEYS), num_blocks)
    might_contain = build_bloom_filter(table)

    def build_requests(block_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        lookup_keys = _LookupBlock(rows, uses, kinds, might_contain).wanted
        packed = pack_columns("shard", lookup_keys % num_shards, keys=lookup_keys)
        return pa.table(
            {**packed, "block": pa.repeat(block_key[0], len(packed["shard"]))}
        )

    def lookup_values(
        shard_key: tuple[pa.Scalar], requests: pa.Table, entries: pa.Table
    ) -> pa.Table:
        keys = entries["key"].to_numpy()
        lookup_keys = unpack_numbers(requests["keys"], np.int64)
        order = np.argsort(keys.view(np.uint64))
        values = np.full(lookup_keys.size, np.nan)
        found, positions = _KeyRangeIndex(keys[order]).find(lookup_keys)
        values[found] = entries["value"].to_numpy()[order][positions]
        sizes = pc.binary_length(requests["keys"]).to_numpy() // lookup_keys.itemsize
        packed = pack_columns(
            "block", np.repeat(requests["block"].to_numpy(), sizes), values=values
        )
        return pa.table(
            {**packed, "shard": pa.repeat(shard_key[0], len(packed["block"]))}
        )

    def aggregate_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _LookupBlock(rows, uses, kinds, might_contain)
        shard_ids = (block.wanted % num_shards).astype(np.min_scalar_type(num_shards))
        values = np.empty(shard_ids.size)
        responses = responses.sort_by("shard")
        values[np.argsort(shard_ids, kind="stable")] = unpack_numbers(
            responses["values"], np.float64
        )
        return pa.table({"key": rows["key"], **block.sums(values)})

    entries = group_by_shard(
        table.withColumn("shard", _partition_id(col("key"), num_shards)),
        "shard",
        num_shards,
    )
    row_hash = xxhash64(spread_by, "text")
    results = []
    block = _partition_id(shiftright(row_hash, 32), num_blocks).alias("block")
    for wave in range(num_waves):
        texts = docs.where(_partition_id(row_hash, num_waves) == wave)
        texts = texts.select(
            block, digest(col("text")).alias("key"), text.alias("text")
        )
        texts = group_by_shard(texts, "block", num_blocks)
        requests = texts.applyInArrow(
            build_requests, "shard int, keys binary, block int"
        )
        responses = group_by_shard(requests, "shard", num_shards).cogroup(entries)
        responses = responses.applyInArrow(
            lookup_values, "block int, values binary, shard int"
        )
        cogrouped = texts.cogroup(group_by_shard(responses, "block", num_blocks))
        results.append(
            staged(
                cogrouped.applyInArrow(aggregate_responses, f"key binary, {fields}"),
                "sums",
            )
        )
    return reduce(DataFrame.union, results).distinct()


class _LookupBlock:
    """The key occurrences extracted from one block of texts.

    Attributes:
        wanted: The distinct keys that the table might contain, sorted as unsigned integers.
    """

    def __init__(
        self,
        rows: pa.Table,
        uses: KeyExtractor,
        kinds: int,
        might_contain: KeyPredicate,
    ) -> None:
        self._uses = np.zeros((kinds, len(rows)), np.int64)
        self._parts: list[
            tuple[int, slice, np.ndarray, np.ndarray, np.ndarray | None]
        ] = []
        row_slice = slice(0, 0)
        text_arrays = rows["text"].chunks
        for texts in (
            array[part] for array in text_arrays for part in chunks(array, _RUN_BYTES)
        ):
            row_slice = slice(row_slice.stop, row_slice.stop + len(texts))
            for kind, counts, keys, ids in uses(texts, might_contain):
                self._uses[kind, row_slice] += counts
                self._parts.append((kind, row_slice, counts, keys, ids))

        keys = distinct_keys(np.concatenate([keys for *_, keys, _ in self._parts]))
        self.wanted = keys.compress(might_contain(keys))

    def sums(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Aggregate per text, given one value per key in ``wanted`` (NaN for a lookup miss)."""
        index = _KeyRangeIndex(self.wanted)
        hits = np.zeros_like(self._uses)
        sums = self._uses * 0.0
        for kind, row_slice, counts, keys, ids in self._parts:
            weights, (found, positions) = np.full(keys.size, np.nan), index.find(keys)
            weights[found] = values[positions]
            weights = weights if ids is None else weights.take(ids)
            text_ids = np.repeat(np.arange(counts.size), counts)
            misses = np.isnan(weights).nonzero()
            weights[misses] = 0.0
            hits[kind, row_slice] += counts - np.bincount(
                text_ids[misses], minlength=counts.size
            )
            sums[kind, row_slice] += np.bincount(text_ids, weights, counts.size)
        metrics = {"uses": self._uses, "hits": hits, "sum": sums}
        return {
            f"{name}_{kind}": metrics[name][kind]
            for kind in range(len(hits))
            for name in metrics
        }


class _KeyRangeIndex:
    """An index of random keys in unsigned order, with about one equal-width bucket per key."""

    def __init__(self, keys: np.ndarray) -> None:
        bits = max(keys.size.bit_length(), 1)
        self._size, self._shift = keys.size, 64 - bits
        self._keys = np.append(keys, -1).view(np.uint64)
        bucket_sizes = np.bincount(
            (self._keys[:-1] >> self._shift).view(np.int64), minlength=1 << bits
        )
        self._starts = np.zeros(bucket_sizes.size, np.int32)
        np.cumsum(bucket_sizes[:-1], dtype=np.int32, out=self._starts[1:])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching keys, both in ``keys`` and in the index."""
        lookup_keys = keys.view(np.uint64)
        positions = self._starts[(lookup_keys >> self._shift).view(np.int64)].astype(
            np.intp
        )
        probed_keys = self._keys[positions]
        pending = np.flatnonzero(probed_keys < lookup_keys)
        while pending.size:
            positions[pending] = next_positions = positions[pending] + 1
            probed_keys[pending] = next_keys = self._keys[next_positions]
            pending = pending[next_keys < lookup_keys[pending]]
        found = np.flatnonzero((probed_keys == lookup_keys) & (positions < self._size))
        return found, positions[found]


def _partition_id(value: Column, num_partitions: int) -> Column:
    return pmod(value, lit(num_partitions)).cast("int")

"""Count the word n-grams in a corpus using 64-bit hash keys.

An n-gram's key is derived from the keys of its *context* (all but the last word) and its *suffix*
(all but the first word). Each text is treated as starting and ending with a boundary token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from consort.llm.batches import chunks
from consort.llm.key_filters import KeyPredicate, build_bloom_filter
from consort.llm.key_runs import group_into_runs
from consort.llm.packing import (
    group_by_shard,
    choose_num_shards,
    pack_columns,
    unpack_numbers,
)
from consort.llm.words import Words, concat_ranges, splitmix64
from consort.operators.skew import draw
from consort.sources.scratch import staged

# Sentinel key for an n-gram that would begin before the start of its text.
NO_KEY = 0

# Each task hashes text in blocks sized for the CPU cache, and pre-aggregates its counts until the
# buffer holds this many n-grams.
_BLOCK_BYTES = 1 << 18
_TALLY_GRAMS = 1 << 20

# Maximum number of shards a task's counts are split into per shuffle, to keep packed rows large.
_FAN_OUT = 1024
_SAMPLE_SIZE = 2000
_PACKED_SCHEMA = "shard int, contexts binary, suffixes binary, counts binary"

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def make_ngram_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute n-gram keys. A unigram uses 0 as its context and the word hash as its suffix."""
    return splitmix64(contexts * np.int64(0x2545F4914F6CDD1D) + suffixes).view(np.int64)


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, eight bytes at a time.

    This avoids the vocabulary that ``Words.hashes`` builds: every pass over the corpus hashes
    every word, and none of them needs it.
    """
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(words.data.size, "<u8", padded, strides=1)

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return splitmix64(
            uint64_windows[starts]
            & _BYTE_PREFIX_MASKS.take(remaining_bytes, mode="clip")
        )

    lengths = words.ends - words.starts
    hashes = hash_blocks(words.starts, lengths) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    block_hashes = hash_blocks(
        words.starts[word_indices] + offsets, lengths[word_indices] - offsets
    )
    np.add.at(hashes, word_indices, splitmix64(block_hashes + offsets.view(np.uint64)))
    return hashes.view(np.int64)


class Tokens:
    """ASCII-lowercased word tokens for a batch of texts, with a boundary token after each text.

    Attributes:
        counts: The number of tokens in each text.
        hashes: The hash of each token.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Words(pc.ascii_lower(texts))
        self.counts = words.counts + 1
        self.hashes = np.insert(hash_words(words), words.bounds[1:], 0)
        self._places = concat_ranges(np.zeros_like(self.counts), self.counts)

    def grams(self, max_length: int) -> Iterator[np.ndarray]:
        """Yield the keys of the n-grams ending at each token, for lengths 1 to ``max_length``.

        An n-gram's context is the (n-1)-gram ending one token earlier: ``np.roll(keys, 1)``. For
        a text's first word, this is the boundary token that ends the previous text.
        """
        keys = make_ngram_keys(np.zeros_like(self.hashes), self.hashes)
        yield keys
        for length in range(2, max_length + 1):
            keys = np.where(
                self.ends_gram(length), make_ngram_keys(np.roll(keys, 1), keys), NO_KEY
            )
            yield keys

    def known_grams(
        self, max_length: int, is_known: KeyPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield per-text n-gram counts and keys in text order, for lengths 1 to ``max_length``.

        All unigrams are included. A longer n-gram is built only if both its context and its suffix
        were included, and is kept only if it satisfies ``is_known``.
        """
        [keys], ends = self.grams(1), np.arange(self.hashes.size)
        yield self.counts, keys
        for length in range(2, max_length + 1):
            contexts = np.roll(keys, 1)
            if length > 2:
                is_adjacent = np.diff(ends, prepend=-2) == 1
                candidates = np.flatnonzero(is_adjacent & self.ends_gram(length)[ends])
                contexts = contexts[candidates]
                keys = keys[candidates]
                ends = ends[candidates]
            keys = make_ngram_keys(contexts, keys)
            known_indices = np.flatnonzero(is_known(keys))
            keys = keys[known_indices]
            ends = ends[known_indices]
            yield np.diff(
                np.searchsorted(ends, np.cumsum(self.counts)), prepend=0
            ), keys

    def ends_gram(self, length: int) -> np.ndarray:
        """Return a mask of tokens with enough context in their text to end a ``length``-gram."""
        return self._places >= length - 2


class NgramCounter:
    """Counts the n-grams in a non-null ``text`` column, one n-gram length at a time.

    Counts are pre-aggregated map-side, so even the most frequent word produces one entry per task.
    The entries are then shuffled into shards. The shard count scales with the number of entries,
    estimated from a small sample. The estimate affects only partitioning, never the results.
    """

    def __init__(self, texts: DataFrame) -> None:
        self._texts = texts
        self._share = min(_SAMPLE_SIZE / max(texts.count(), 1), 1.0)
        self._drawn = staged(draw(texts, self._share).repartition(1), "draw")

    def count(
        self, length: int, min_count: int, lower_order_df: DataFrame | None = None
    ) -> DataFrame:
        """Count the n-grams of the given length that occur at least ``min_count`` times.

        Args:
            lower_order_df: The keys of the frequent (n-1)-grams; not needed for unigrams. An
                n-gram cannot be more frequent than its context or suffix, so most infrequent
                n-grams can be pruned before the shuffle.

        Returns:
            A DataFrame with columns ``key``, ``context``, ``suffix`` and ``count``.
        """
        spark = self._texts.sparkSession
        is_frequent = build_bloom_filter(lower_order_df) if length > 1 else None
        shards_per_stage = _plan_shuffle_stages(self.shards_for(length, is_frequent))

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _pack_counts_by_shard(
                _count_ngrams(length, is_frequent, batches), shards_per_stage[0]
            )

        def aggregate_shard(shard: pa.Table) -> pa.Table:
            totals = _NgramCounts.of_cells(shard).summed()
            contexts, suffixes, counts = (
                column[totals.counts >= min_count] for column in totals
            )
            keys = make_ngram_keys(contexts, suffixes)
            return pa.table(
                {"key": keys, "context": contexts, "suffix": suffixes, "count": counts}
            )

        packed_df = self._texts.mapInArrow(count_partition, _PACKED_SCHEMA)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        for shards, next_shards in pairwise(shards_per_stage):
            salt = pmod(F.hash("suffixes"), lit(math.ceil(num_partitions / shards)))
            packed_df = packed_df.repartition(
                num_partitions, "shard", salt
            ).sortWithinPartitions("shard")
            packed_df = packed_df.mapInArrow(
                partial(_reshard_counts, next_shards), _PACKED_SCHEMA
            )
        schema = "key long, context long, suffix long, count long"
        return group_by_shard(packed_df, "shard", shards_per_stage[-1]).applyInArrow(
            aggregate_shard, schema
        )

    def shards_for(self, length: int, is_frequent: KeyPredicate | None = None) -> int:
        """Estimate the number of shards needed for the partial counts from all tasks."""

        def count_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ngram_counts in _merge_counts(
                _count_ngrams(length, is_frequent, batches)
            ):
                yield pa.record_batch({"entries": [ngram_counts.counts.size]})

        sample_entries = (
            self._drawn.mapInArrow(count_entries, "entries long")
            .agg(F.sum("entries"))
            .first()[0]
        )
        return choose_num_shards(
            self._texts.sparkSession, (sample_entries or 0) / self._share / _TALLY_GRAMS
        )


class _NgramCounts(NamedTuple):
    contexts: np.ndarray
    suffixes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_cells(cls, cells: pa.Table) -> _NgramCounts:
        return cls(*(unpack_numbers(cells[name], np.int64) for name in cls._fields))

    def summed(self) -> _NgramCounts:
        runs = group_into_runs(make_ngram_keys(self.contexts, self.suffixes))
        running_totals = np.cumsum(self.counts.take(runs.order))[
            runs.starts + runs.sizes - 1
        ]
        unique_indices = runs.order[runs.starts]
        counts = np.diff(running_totals, prepend=0)
        return _NgramCounts(
            self.contexts.take(unique_indices),
            self.suffixes.take(unique_indices),
            counts,
        )


def _count_ngrams(
    length: int, is_frequent: KeyPredicate | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[_NgramCounts]:
    for batch in batches:
        for chunk in chunks(batch["text"], _BLOCK_BYTES):
            tokens = Tokens(batch["text"][chunk])
            contexts = np.zeros_like(tokens.hashes)
            suffixes = tokens.hashes
            if is_frequent:
                *_, keys = tokens.grams(length - 1)
                frequent_mask = is_frequent(keys)
                indices = np.flatnonzero(
                    frequent_mask & np.roll(frequent_mask, 1) & tokens.ends_gram(length)
                )
                contexts = keys[indices - 1]
                suffixes = keys[indices]
            yield _NgramCounts(contexts, suffixes, np.ones_like(contexts))


def _merge_counts(partial_counts: Iterable[_NgramCounts]) -> Iterator[_NgramCounts]:
    """Merge partial counts in a buffer, flushing it as needed to bound memory use."""

    def merge_buffer() -> _NgramCounts:
        return _NgramCounts(*map(np.concatenate, zip(*buffer))).summed()

    buffer: list[_NgramCounts] = []
    for ngram_counts in partial_counts:
        buffer.append(ngram_counts)
        if sum(item.counts.size for item in buffer) >= _TALLY_GRAMS:
            buffer = [merge_buffer()]
            if buffer[0].counts.size >= _TALLY_GRAMS // 2:
                yield buffer.pop()
    if buffer:
        yield merge_buffer()


def _pack_counts_by_shard(
    partial_counts: Iterable[_NgramCounts], shards: int
) -> Iterator[pa.RecordBatch]:
    for ngram_counts in _merge_counts(partial_counts):
        shard_ids = (
            make_ngram_keys(ngram_counts.contexts, ngram_counts.suffixes) % shards
        )
        yield pa.record_batch(
            pack_columns("shard", shard_ids, **ngram_counts._asdict())
        )


def _reshard_counts(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _pack_counts_by_shard(
        (_NgramCounts.of_cells(pa.table(batch)) for batch in batches), shards
    )


def _plan_shuffle_stages(shards: int) -> list[int]:
    """Return the shard count per shuffle. Each divides the next; the last is at least ``shards``."""
    shards_per_stage = [min(shards, _FAN_OUT)]
    while shards_per_stage[-1] < shards:
        shards_per_stage.append(
            shards_per_stage[-1]
            * min(math.ceil(shards / shards_per_stage[-1]), _FAN_OUT)
        )
    return shards_per_stage

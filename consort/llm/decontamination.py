"""Benchmark decontamination by greedy string tiling.

A document is contaminated if its matching tiles, in any order, cover enough of a benchmark item.
Every tile consists of *seeds*: shared n-grams of the minimum tile length. Document seeds are
hash-joined with item seeds, and only candidate pairs that could reach the coverage threshold are
tiled.

The benchmark is broadcast in blocks of bounded size, with one scan of the documents per block. The
search never shuffles the texts, and its cost does not depend on similarity between documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from consort.llm.batches import apply_kernel
from consort.llm.columns import digest, text_or_empty
from consort.llm.joins import lookup_join
from consort.llm.scripts import WORD_WEIGHT, text_weights, tokenise
from consort.llm.tiling import greedy_tiles
from consort.llm.words import KarpRabin, Words, concat_ranges
from consort.sources.scratch import staged

# Seeds with more occurrences in a block are treated as boilerplate, such as a question template.
_COMMON_SEED_THRESHOLD = 8
_MAX_JOIN_ROWS = 1 << 20


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark item in a document.

    Lengths are measured in words or Han characters. Items in kana, Thai or similar scripts need
    two or three times as many characters, since each carries less information.

    Attributes:
        min_match: Minimum tile length. Shorter items must match in full.
        min_coverage: Minimum fraction of an item's tokens that tiles must cover, inclusive.
        min_tokens: Minimum total length that tiles must cover. Shorter items must be fully covered.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_tokens: int = 10

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError("min_match must be at least 1, and min_coverage in (0, 1]")

    def thresholds(self, items: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's minimum tile length and required coverage, both in tokens."""
        counts = items.counts
        weights = np.maximum(text_weights(items), 1)

        def to_token_counts(length: int) -> np.ndarray:
            return np.minimum(-(-length * WORD_WEIGHT * counts // weights), counts)

        by_coverage = np.ceil(counts * self.min_coverage - 1e-9).astype(np.int64)
        return to_token_counts(self.min_match), np.maximum(
            by_coverage, to_token_counts(self.min_tokens)
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item anywhere in their ``text``.

    Tokens are case-insensitive runs of letters and digits, or single characters in scripts without
    spaces. An exact copy of an item with at least one token always matches, however short. Texts
    with no tokens, including null and empty ones, never match on either side. Items are
    deduplicated by text, keeping the lowest ``item_id``. Identical documents get identical results,
    and an empty benchmark flags nothing.

    Args:
        benchmark: Benchmark items, with ``item_id`` and ``text`` columns.
        block_bytes: Maximum bytes of benchmark text per scan of the documents, unless a single
            item is larger. Does not affect the result.

    Returns:
        The input rows with these columns added or replaced: ``contaminated``; ``matches``, the
        matched items sorted by ID, each with its coverage and its tiles as token positions; and
        ``coverage``, the maximum coverage across matches, or 0 if there are none.
    """
    items = benchmark.groupBy(text_or_empty("text").alias("text"))
    items = staged(items.agg(F.min("item_id").alias("item_id")), "items")
    match_type = f"""array<struct<
        item_id: {items.schema["item_id"].dataType.simpleString()}, coverage: double,
        tiles: array<struct<item_start: long, doc_start: long, length: long>>>>"""

    block_hits = []
    for block in _iter_benchmark_blocks(items, block_bytes):
        index = docs.sparkSession.sparkContext.broadcast(_build_seed_index(block, rule))
        result = apply_kernel(
            "text", partial(_find_matches, index), f"matches {match_type}"
        )
        hits = docs.select("text", result["matches"].alias("matches")).where(
            "size(matches) > 0"
        )
        block_hits.append(
            staged(hits.select(digest(col("text")).alias("key"), "matches"), "hits")
        )
        index.destroy()

    merged = array_sort(flatten(collect_list("matches"))).alias("matches")
    lookup = staged(
        reduce(DataFrame.union, block_hits).distinct().groupBy("key").agg(merged),
        "leaks",
    )

    def build_output_columns(entry: Column) -> dict[str, Column]:
        return {
            "contaminated": entry.isNotNull(),
            "coverage": coalesce(array_max(entry["matches"]["coverage"]), lit(0.0)),
            "matches": coalesce(entry["matches"], array().cast(match_type)),
        }

    return lookup_join(
        docs, digest(col("text")), lookup, build_output_columns, spread_by="doc_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, leaving all columns unchanged."""
    wrapped = docs.select("doc_id", "text", struct("*").alias("row"))
    return (
        flag_contamination(wrapped, benchmark, rule)
        .where("NOT contaminated")
        .select("row.*")
    )


def _iter_benchmark_blocks(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition the items until each block fits, collecting one at a time."""
    item_count, total_bytes = items.agg(
        count("*"), F.sum(octet_length("text") + 8)
    ).first()
    if item_count > 1 and total_bytes > block_bytes:
        num_buckets = min(math.ceil(1.2 * total_bytes / block_bytes), item_count)
        for bucket in range(num_buckets):
            in_bucket = pmod(xxhash64("text", lit(depth)), lit(num_buckets)) == bucket
            yield from _iter_benchmark_blocks(
                items.where(in_bucket), block_bytes, depth + 1
            )
    elif item_count or not depth:
        yield items.toArrow()


def _build_seed_index(items: pa.Table, rule: ContaminationRule) -> dict:
    """Tokenise the items and build an inverted index from each seed to the items containing it.

    Common seeds are omitted for an item if they cannot reach its required coverage on their own,
    since a matching document must then share one of its other seeds. ``slack`` is the number of
    tokens that those other seeds must cover.
    """
    words = tokenise(items["text"].combine_chunks())
    min_tile_lengths, required_tokens = rule.thresholds(words)
    starts = concat_ranges(
        words.bounds[:-1], words.counts - np.maximum(min_tile_lengths, 1) + 1
    )
    lengths = min_tile_lengths[words.owners[starts]]
    seeds = KarpRabin(words.hashes).windows(starts, lengths)
    _, seed_ids, seed_counts = np.unique(seeds, return_inverse=True, return_counts=True)
    is_common = seed_counts[seed_ids] > _COMMON_SEED_THRESHOLD
    common_positions = np.unique(concat_ranges(starts[is_common], lengths[is_common]))
    slack = required_tokens - np.bincount(
        words.owners[common_positions], minlength=required_tokens.size
    )

    is_indexed = ~is_common | (slack <= 0)[words.owners[starts]]
    postings = pd.DataFrame(
        {"seed": seeds[is_indexed], "item": words.owners[starts[is_indexed]]}
    )
    postings = postings.drop_duplicates().sort_values("seed")
    unique_seeds, offsets, sizes = np.unique(
        postings["seed"], return_index=True, return_counts=True
    )
    return {
        "seeds": pd.Index(unique_seeds),
        "firsts": offsets,
        "sizes": sizes,
        "postings": postings["item"].to_numpy(),
        "item_ids": items["item_id"].to_pylist(),
        "tokens": words.hashes,
        "bounds": words.bounds,
        "shortest": min_tile_lengths,
        "seed_lengths": np.unique(lengths).tolist(),
        "needed": required_tokens,
        "slack": np.where(slack > 0, slack, required_tokens),
    }


def _find_candidate_pairs(words: Words, index: dict) -> Iterator[tuple[int, int]]:
    """Yield the (document, item) index pairs that share enough seeds to be a possible match."""
    hasher = KarpRabin(words.hashes)
    shared_seeds = [np.empty((2, 0), np.intp)]
    for length in index["seed_lengths"]:
        starts = words.window_starts(length)
        seeds = index["seeds"].get_indexer(hasher.windows(starts, length))
        shared_seeds.append(
            np.stack([words.owners[starts[seeds >= 0]], seeds[seeds >= 0]])
        )
    doc_indices, seeds = np.hstack(shared_seeds)
    hits = (
        pd.DataFrame({"doc": doc_indices, "seed": seeds})
        .groupby(["doc", "seed"])
        .size()
    )
    docs, seeds, hit_counts = hits.reset_index().to_numpy().T

    # A document joins each posting at most once, so batching by document bounds the join size.
    join_sizes = np.bincount(docs, index["sizes"][seeds]).astype(np.int64)
    batch_ids = (np.cumsum(join_sizes) // _MAX_JOIN_ROWS)[docs]
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        sizes = index["sizes"][seeds[in_batch]]
        items = index["postings"][
            concat_ranges(index["firsts"][seeds[in_batch]], sizes)
        ]
        pair_keys = np.repeat(docs[in_batch], sizes) * index["needed"].size + items
        unique_pairs, pair_ids = np.unique(pair_keys, return_inverse=True)
        doc, item = np.divmod(unique_pairs, index["needed"].size)
        max_covered = index["shortest"][item] * np.bincount(
            pair_ids, np.repeat(hit_counts[in_batch], sizes)
        )
        is_candidate = max_covered >= index["slack"][item]
        yield from zip(doc[is_candidate].tolist(), item[is_candidate].tolist())


def _find_matches(block: Broadcast, texts: pa.Array) -> dict:
    index, words = block.value, tokenise(texts)
    matches: list[list[tuple]] = [[] for _ in range(len(texts))]
    for doc, item in _find_candidate_pairs(words, index):
        item_tokens = index["tokens"][index["bounds"][item] : index["bounds"][item + 1]]
        doc_tokens = words.hashes[words.bounds[doc] : words.bounds[doc + 1]]
        tiles = greedy_tiles(item_tokens, doc_tokens, int(index["shortest"][item]))
        covered_tokens = sum(tile.length for tile in tiles)
        if covered_tokens >= index["needed"][item]:
            coverage = covered_tokens / item_tokens.size
            matches[doc].append((index["item_ids"][item], coverage, sorted(tiles)))
    return {"matches": matches}

"""Near-duplicate detection using SimHash (Charikar, 2002).

Texts are scanned once to compute fingerprints. Identical fingerprints are deduplicated before the
shuffle, so any number of copies counts as one. A trie self-join finds similar pairs among the
distinct fingerprints, and distributed graph contraction groups them into connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from consort.llm.batches import apply_kernel
from consort.llm.columns import digest, unique_column_name
from consort.llm.joins import lookup_join
from consort.llm.trie_join import MAX_KEYS_PER_TASK, hamming_links
from consort.llm.words import Words, concat_ranges
from consort.operators.components import connected_components
from consort.sources.scratch import staged

_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text, as a long.

    A bit is set if it is set in more than half of the shingle hashes. A-Z are lowercased, words
    are split on ASCII whitespace, and each shingle is joined with spaces and hashed with XXH64.
    Repeated shingles count each time. A text with fewer than ``shingle_words`` words forms one
    shingle, and a text that is null or has no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return apply_kernel(
        text, lambda texts: {"bits": _simhash_bits(texts, shingle_words)}, "bits long"
    )["bits"]


def _simhash_bits(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    buffer, offsets = words.spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = starts + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
    xxh64 = xxhash.xxh64_intdigest
    spans = zip(offsets[starts].data, (offsets[stops] - 1).data)
    hashes = np.fromiter(
        (xxh64(buffer[start:end], _SEED) for start, end in spans), np.uint64
    )

    sizes = shingle_counts[shingle_counts > 0].astype(np.uint64)
    hash_offsets = (np.cumsum(sizes) - sizes).astype(np.intp)
    majority_bits = np.zeros(sizes.size, np.uint64)
    # Each sum counts two bit positions at once, one in each 32-bit half.
    for bit in range(32):
        bit_counts = np.add.reduceat(hashes >> bit & 0x1_0000_0001, hash_offsets)
        majority_bits |= (2 * (bit_counts & 0xFFFF_FFFF) > sizes).astype(
            np.uint64
        ) << bit
        majority_bits |= (2 * (bit_counts >> 32) > sizes).astype(np.uint64) << (
            bit + 32
        )
    result = np.zeros(len(texts), np.int64)
    result[shingle_counts > 0] = majority_bits.view(np.int64)
    return result


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keys_per_task: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Transitively group documents with fingerprints within Hamming distance ``max_distance``.

    Only ``doc_id`` and the full ``text`` are read. Null and empty texts are grouped like any
    other. Duplicate rows are preserved, a shared id alone does not group rows, and empty input
    produces empty output.

    Returns:
        One row per input row with ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the
        minimum id in its group, which is null only if every id in the group is null.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = staged(docs.select("doc_id", simhash), "fingerprints")
    return _with_component_min(
        fingerprints, "doc_id", "component_id", max_distance, keys_per_task
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    keys_per_task: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by row contents.
    """
    doc_hash = digest(col("doc_id"), col("text"))
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", doc_hash.alias("identity")
    )
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = staged(docs.select(sort_key.alias("rank"), simhash), "fingerprints")
    ranked = _with_component_min(
        fingerprints, "rank", "best", max_distance, keys_per_task
    )

    # Most rows are unique and kept as is, so the lookup only holds keys to drop or deduplicate.
    key_stats = ranked.groupBy(col("rank.identity").alias("key")).agg(
        bool_or(col("rank") == col("best")).alias("wins"), count("*").alias("rows")
    )
    duplicates = staged(
        key_stats.where("NOT wins OR rows > 1").drop("rows"), "duplicates"
    )
    keep_col = unique_column_name(docs, "wins")
    row_num_col = unique_column_name(docs, "place")
    flagged = lookup_join(
        docs, doc_hash, duplicates, lambda row: {keep_col: row["wins"]}, "doc_id"
    )
    deduplicated = flagged.where(isnull(keep_col))
    if not duplicates.where("wins").isEmpty():
        window = Window.partitionBy(doc_hash).orderBy(xxhash64(to_json(struct("*"))))
        numbered = flagged.where(col(keep_col)).withColumn(
            row_num_col, row_number().over(window)
        )
        deduplicated = deduplicated.union(
            numbered.where(col(row_num_col) == 1).drop(row_num_col)
        )
    return deduplicated.drop(keep_col)


def _with_component_min(
    df: DataFrame,
    value_col: str,
    output_col: str,
    max_distance: int,
    keys_per_task: int,
) -> DataFrame:
    """Add ``output_col``, the minimum ``value_col`` per connected component of ``fingerprint``."""
    distinct = df.groupBy(col("fingerprint").alias("key")).agg(
        F.min(value_col).alias("own")
    )
    distinct = staged(distinct, "distinct")
    components = connected_components(
        hamming_links(distinct, max_distance, keys_per_task)
    )
    component_by_key = components.select(col("node").alias("key"), "component")
    members = staged(distinct.join(component_by_key, "key", "left"), "members")

    groups = members.where(isnotnull("component")).groupBy(
        col("component").alias("key")
    )
    min_by_key = lookup_join(
        members,
        col("component"),
        staged(groups.agg(F.min("own").alias("lowest")), "groups"),
        lambda group: {"lowest": coalesce(group["lowest"], "own")},
        spread_by="key",
    )
    return lookup_join(
        df,
        col("fingerprint"),
        min_by_key.select("key", "lowest"),
        lambda row: {output_col: row["lowest"]},
        spread_by=value_col,
    )

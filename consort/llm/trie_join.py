"""A Hamming-distance self-join of 64-bit keys, using a binary trie.

The trie is traversed in node pairs, and a pair is pruned when the distance between its prefixes
exceeds the threshold. Two keys within k bits differ by at most k // 2 in one of their halves. The
trie is therefore built twice, once with each half first, and allows only k // 2 mismatches in its
upper 32 levels, where it is dense. This produces no false negatives.

Spark traverses the top of the trie, with one row per key and node pair containing it. It descends
until every node pair fits in a task, however skewed the keys are. Each task finishes the traversal
and returns a spanning forest of its matches rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from consort.llm.joins import lookup_join
from consort.sources.scratch import staged

MAX_KEYS_PER_TASK = 100_000

_BITS, _HALF = 64, 32
_STRIDE = 4
_FRONTIER_PAIRS = 1 << 17

# ``diff`` is the XOR of the two node prefixes, and ``path`` is the smaller prefix.
_NODE_PAIR_COLUMNS = ["swapped", "depth", "diff", "path"]


def hamming_links(
    keys: DataFrame, max_distance: int, max_task_keys: int = MAX_KEYS_PER_TASK
) -> DataFrame:
    """Return edges spanning the connected components formed by keys within ``max_distance`` bits.

    Args:
        keys: Distinct longs in ``key``. Read several times, so it should be materialized.
        max_task_keys: Maximum number of keys a task holds at once. Does not affect the components.
    """
    if not 0 <= max_distance <= _BITS or max_task_keys < 2:
        raise ValueError("max_distance must be from 0 to 64, and task_keys at least 2")
    swapped_key = shiftleft("key", _HALF).bitwiseOR(shiftrightunsigned("key", _HALF))
    df = keys.select("key", explode(lit([False, True])).alias("swapped")).withColumns(
        {
            "key": when(col("swapped"), swapped_key).otherwise(col("key")),
            "diff": lit(0).cast("long"),
        }
    )

    # At this depth uniform keys stay well below the task limit, so only skewed branches go deeper.
    depth = (32 * keys.count() // max_task_keys).bit_length()
    df = _descend(df, 0, depth, max_distance)
    completed_dfs = []
    while not (oversized := _oversized_node_pairs(df, max_task_keys)).isEmpty():
        flagged = lookup_join(
            df,
            struct(*_NODE_PAIR_COLUMNS),
            oversized,
            lambda entry: {"open": entry["open"]},
            "key",
        )
        flagged = staged(flagged, "trie")
        completed_dfs.append(flagged.where(isnull("open")).drop("open"))
        start_depth = depth
        depth = min(depth + _STRIDE, _BITS)
        df = _descend(
            flagged.where("open").drop("open"), start_depth, depth, max_distance
        )

    def build_spanning_forest(
        group_key: tuple[pa.Scalar, ...], group: pa.Table
    ) -> pa.Table:
        is_swapped, level, diff, _ = (field.as_py() for field in group_key)
        node_keys = np.sort(group["key"].to_numpy().view(np.uint64))
        roots = np.arange(node_keys.size)
        for left, right in find_close_pairs(
            node_keys, level, diff % (1 << _BITS), max_distance
        ):
            roots = _united(roots, left, right)
        node_keys = (
            node_keys << _HALF | node_keys >> _HALF if is_swapped else node_keys
        ).view(np.int64)
        is_non_root = roots != np.arange(node_keys.size)
        return pa.table(
            {"root": node_keys[roots[is_non_root]], "member": node_keys[is_non_root]}
        )

    node_pairs = (
        reduce(DataFrame.unionByName, completed_dfs, df)
        .drop("node")
        .groupBy(*_NODE_PAIR_COLUMNS)
    )
    return node_pairs.applyInArrow(build_spanning_forest, "root long, member long")


def _max_prefix_distance(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed between two prefixes of length ``depth``."""
    return max_distance // 2 if depth <= _HALF else max_distance


def _signed_long_literal(bits: int) -> Column:
    return lit(bits - (bits >> (_BITS - 1) << _BITS)).cast("long")


def _descend(
    df: DataFrame, start_depth: int, depth: int, max_distance: int
) -> DataFrame:
    """Expand each key's node pair from ``start_depth`` to ``depth``, pruning by Hamming distance."""
    for level in range(start_depth, depth, _STRIDE):
        next_level = min(level + _STRIDE, depth)
        diff_masks = [
            _signed_long_literal(bits << (_BITS - next_level))
            for bits in range(1 << (next_level - level))
            if bits.bit_count() <= _max_prefix_distance(next_level, max_distance)
        ]
        df = df.withColumn("step", explode(array(*diff_masks)))
        df = df.withColumn("diff", col("diff").bitwiseOR(col("step"))).drop("step")
        upper_half_distance = bit_count(shiftrightunsigned("diff", _HALF))
        df = df.where(upper_half_distance <= _max_prefix_distance(_HALF, max_distance))
        df = df.where(bit_count("diff") <= max_distance)
    node = col("key").bitwiseAND(
        _signed_long_literal(((1 << depth) - 1) << (_BITS - depth))
    )
    path = least(node, node.bitwiseXOR(col("diff")))
    return df.withColumns({"depth": lit(depth), "node": node, "path": path})


def _oversized_node_pairs(df: DataFrame, max_task_keys: int) -> DataFrame:
    """Return the node pairs too large for one task. ``open`` is true if both nodes are non-empty."""
    has_both_nodes = (col("diff") == 0) | (F.min("node") != F.max("node"))
    sizes = df.groupBy(*_NODE_PAIR_COLUMNS).agg(
        count("*").alias("size"), has_both_nodes.alias("open")
    )
    oversized = sizes.where(col("size") > max_task_keys)
    return staged(
        oversized.select(struct(*_NODE_PAIR_COLUMNS).alias("key"), "open"), "crowded"
    )


def find_close_pairs(
    keys: np.ndarray, depth: int, diff: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the trie from one node pair, yielding the indices of matching keys in batches.

    ``keys`` holds the sorted keys of both nodes. It is an implicit trie: each node is an index range.
    """
    left, right = (0, keys.size), (0, keys.size)
    if diff:
        split = np.searchsorted(keys, keys[-1] >> (_BITS - depth) << (_BITS - depth))
        left, right = (0, split), (split, keys.size)
    stack = (
        [(depth, np.array([[*left, *right, diff.bit_count()]]).T)] if left[1] else []
    )

    while stack:
        depth, pairs = stack.pop()
        # Two single-key nodes cannot branch further, so compute their distance directly.
        is_leaf = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        first = pairs[0, is_leaf]
        second = pairs[2, is_leaf]
        is_match = (first != second) & (
            np.bitwise_count(keys[first] ^ keys[second]) <= max_distance
        )
        if is_match.any():
            yield first[is_match], second[is_match]
        if not is_leaf.all():
            children = _child_pairs(
                keys,
                pairs[:, ~is_leaf],
                depth,
                _max_prefix_distance(depth + 1, max_distance),
            )
            for start in range(0, children.shape[1], _FRONTIER_PAIRS):
                stack.append((depth + 1, children[:, start : start + _FRONTIER_PAIRS]))


def _child_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> np.ndarray:
    left, left_end, right, right_end, distances = pairs
    shift = _BITS - 1 - depth
    left_split = np.searchsorted(keys, (keys[left] >> shift | 1) << shift)
    right_split = np.searchsorted(keys, (keys[right] >> shift | 1) << shift)
    may_differ = distances < max_distance
    branches = [
        (left, left_split, right, right_split, distances, True),
        (left_split, left_end, right_split, right_end, distances, True),
        (left, left_split, right_split, right_end, distances + 1, may_differ),
        (
            left_split,
            left_end,
            right,
            right_split,
            distances + 1,
            may_differ & (left != right),
        ),
    ]
    children = []
    for *child, allowed in branches:
        valid_indices = np.flatnonzero(
            allowed & (child[0] < child[1]) & (child[2] < child[3])
        )
        children.append(np.stack([values[valid_indices] for values in child]))
    return np.hstack(children)


def _united(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge ``left`` with ``right`` by union-find and return the lowest index in each element's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots

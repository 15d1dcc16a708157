"""Sort-based grouping of random 64-bit keys, which has better CPU cache locality than hashing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class KeyRuns(NamedTuple):
    """Keys sorted in unsigned order and grouped into runs of equal values.

    Attributes:
        keys: The key of each run.
        starts: The start offset of each run in ``order``.
        order: The original indices of the keys, in sorted order.
    """

    keys: np.ndarray
    starts: np.ndarray
    order: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of occurrences of each key."""
        return np.diff(self.starts, append=self.order.size)

    @property
    def ids(self) -> np.ndarray:
        """The run index of each key, in input order."""
        increments, ids = np.zeros(
            (2, self.order.size), np.min_scalar_type(self.keys.size)
        )
        increments[self.starts[1:]] = 1
        ids[self.order] = np.cumsum(increments, dtype=increments.dtype)
        return ids


def distinct_keys(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys, sorted in unsigned order."""
    sorted_keys = np.sort(keys.view(np.uint64))
    return sorted_keys[_find_run_starts(sorted_keys)].view(np.int64)


def group_into_runs(keys: np.ndarray) -> KeyRuns:
    """Group arbitrary int64 keys exactly. Fastest when distinct keys differ in their high bits."""
    # Sorting values is much faster than argsort, so pack each index into its key's low bits.
    index_mask = (1 << keys.size.bit_length()) - 1
    order = keys & ~index_mask
    order |= np.arange(keys.size)
    order.view(np.uint64).sort()
    order &= index_mask
    sorted_keys = keys.take(order).view(np.uint64)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        full_key_order = np.argsort(sorted_keys, kind="stable")
        sorted_keys = sorted_keys[full_key_order]
        order = order[full_key_order]
    starts = _find_run_starts(sorted_keys)
    return KeyRuns(sorted_keys[starts].view(np.int64), starts, order)


def _find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(sorted_keys.size, bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)

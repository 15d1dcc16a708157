"""Bloom filters over tables of random 64-bit keys, used by tasks to skip keys that cannot match."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from consort.llm.joins import get_broadcast_threshold

# Maximum average keys per 64-bit word, and the offsets of the 6-bit key fields that pick bits to set.
_KEYS_PER_WORD = 6
_BIT_OFFSETS = (0, 6, 12)

KeyPredicate = Callable[[np.ndarray], np.ndarray]


def build_bloom_filter(keys_df: DataFrame) -> KeyPredicate:
    """Build an executor-side membership test for the ``key`` column of a persisted DataFrame.

    The test has no false negatives and few false positives. The filter stays within the broadcast
    threshold and is never overfilled. If the table is too large, the filter covers only the lowest
    key range that fits, and all keys above that range test positive.
    """
    spark = keys_df.sparkSession
    shift = 64 - max((keys_df.count() // _KEYS_PER_WORD).bit_length(), 1)
    n_words = min(1 << (64 - shift), get_broadcast_threshold(spark) // 16)
    word_index = shiftrightunsigned("key", shift)
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(key >> {offset} & 63))" for offset in _BIT_OFFSETS
        )
    )
    word_masks = (
        keys_df.where(word_index < n_words)
        .groupBy(word_index)
        .agg(bit_or(bitmask))
        .toArrow()
    )
    bloom = np.append(np.zeros(n_words, np.int64), -1)
    bloom[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    bloom_broadcast = spark.sparkContext.broadcast(bloom)

    def might_contain(keys: np.ndarray) -> np.ndarray:
        words = bloom_broadcast.value.take(
            (keys.view(np.uint64) >> shift).view(np.int64), mode="clip"
        )
        return (
            reduce(
                np.bitwise_and,
                (words >> (keys >> offset & 63) for offset in _BIT_OFFSETS),
            )
            & 1
            == 1
        )

    return might_contain

"""Character-level interpolated Kneser-Ney models, one per language (Chen and Goodman, 1998).

The probability of a character given a context is its *discounted probability* (``share``), plus the
context's *backoff weight* times its probability given the context without its first character.
Highest-order n-grams use raw counts, lower orders use continuation counts (the number of distinct
preceding characters), and the empty context backs off to a uniform distribution.

Counting and estimation run in Spark over all training texts. Only then are the models pruned to a
size limit and collected. The probability mass of a pruned n-gram moves to its context's backoff
weight, so every distribution still sums to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    left,
    lit,
    right,
    sequence,
    when,
)

from consort.llm.batches import split_batches_by_key, sum_counts_per_task
from consort.llm.characters import (
    NormalizedCharacters,
    to_code_points,
    hash_ngrams,
    decode_code_points,
)
from consort.sources.scratch import staged

# Approximate number of letters and marks in Unicode.
ALPHABET_SIZE = 150_000

# Used when the discount cannot be estimated because no n-gram has count 1, or none has count 2.
FALLBACK_DISCOUNT = 0.75

# Hashes in ascending order and their corresponding values.
HashArray = tuple[np.ndarray, np.ndarray]

# Per n-gram length, starting at 1: discounted n-gram probabilities and context backoff weights.
NgramTables = list[tuple[HashArray, HashArray]]


class CharacterModels(NamedTuple):
    """N-gram ``tables`` up to length ``order`` for each of the sorted ``languages``."""

    order: int
    languages: list[str]
    tables: list[NgramTables]


def fit_character_models(
    texts: DataFrame, order: int, max_grams: int
) -> CharacterModels:
    """Fit one model per ``lang`` on the full ``text`` of its rows. Neither column may be null.

    Args:
        max_grams: Maximum total number of n-grams, split evenly across languages. Each language
            keeps the n-grams that are strictly more frequent than the first one over its budget.
    """
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram string, count long"
    )
    top_order_counts = staged(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("seen")),
        "grams",
    )
    counts = staged(_count_all_orders(top_order_counts, order), "counts")
    summary = _compute_discounts_and_cutoffs(counts, max_grams)

    # Safe to broadcast: one row per remaining language and length, so at most ``max_grams`` rows.
    count = col("count")
    is_retained = col("seen") >= col("min_seen")
    ngrams = counts.join(broadcast(summary), ["lang", "length"])
    ngrams = ngrams.withColumn("mass", when(is_retained, count - col("discount")))
    context_cols = ["lang", "length", "context"]
    totals = ngrams.groupBy(context_cols).agg(
        F.sum(count).alias("total"), F.sum("mass").alias("given")
    )
    entries = ngrams.where(is_retained).join(
        totals.where("given IS NOT NULL"), context_cols
    )
    discounted_prob = col("mass") / col("total")
    backoff = 1 - col("given") / col("total")
    entries = entries.select(
        *context_cols, "gram", discounted_prob.alias("share"), backoff.alias("backoff")
    )

    tables: dict[str, NgramTables] = {}
    for (language, length), group in (
        entries.toArrow().to_pandas().groupby(["lang", "length"])
    ):
        code_points = to_code_points(pa.array(group["gram"])).reshape(-1, length)
        discounted_probs = _build_hash_array(code_points, group["share"].to_numpy())
        backoffs = _build_hash_array(code_points[:, :-1], group["backoff"].to_numpy())
        tables.setdefault(language, []).append((discounted_probs, backoffs))
    return CharacterModels(order, list(tables), list(tables.values()))


def compute_cross_entropies(
    tables: list[NgramTables], characters: NormalizedCharacters
) -> np.ndarray:
    """Return cross-entropies in bits per character, with a row per model and a column per text."""
    bits = np.zeros((len(tables), characters.counts.size))
    for ngrams, ngram_ids, text_ids in characters.stretches():
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        for model_bits, probability in zip(
            bits, iter_ngram_probabilities(tables, ngrams)
        ):
            model_bits[text_ids[starts]] -= np.add.reduceat(
                np.log2(probability)[ngram_ids], starts
            )
    return bits / np.maximum(characters.counts, 1)


def iter_ngram_probabilities(
    tables: list[NgramTables], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per model, the probability of each n-gram's last character given its context."""
    suffixes = (ngrams[:, -length:] for length in range(1, ngrams.shape[1] + 1))
    lookup_keys = [
        [
            np.unique(hash_ngrams(part), return_inverse=True)
            for part in (suffix, suffix[:, :-1])
        ]
        for suffix in suffixes
    ]
    for model_tables in tables:
        probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for (discounted_probs, backoffs), (suffix, context) in zip(
            model_tables, lookup_keys
        ):
            probability = (
                _lookup_hashes(discounted_probs, *suffix, 0.0)
                + _lookup_hashes(backoffs, *context, 1.0) * probability
            )
        yield probability


def _lookup_hashes(
    table: HashArray, hashes: np.ndarray, inverse: np.ndarray, default: float
) -> np.ndarray:
    keys, values = table
    positions = np.minimum(np.searchsorted(keys, hashes), keys.size - 1)
    return np.where(keys[positions] == hashes, values[positions], default)[inverse]


def _build_hash_array(ngrams: np.ndarray, values: np.ndarray) -> HashArray:
    keys, first_indices = np.unique(hash_ngrams(ngrams), return_index=True)
    return keys, values[first_indices]


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_chunk_counts() -> Iterator[pa.Table]:
        for language, batch in split_batches_by_key(batches, "lang"):
            for ngrams, ngram_ids, _ in NormalizedCharacters(
                batch["text"], order
            ).stretches():
                languages = pa.repeat(language, len(ngrams))
                counts = np.bincount(ngram_ids)
                yield pa.table(
                    {
                        "lang": languages,
                        "gram": decode_code_points(ngrams),
                        "count": counts,
                    }
                )

    for table in sum_counts_per_task(iter_chunk_counts()):
        yield from table.to_batches(1 << 16)


def _count_all_orders(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Return every n-gram with its ``context``, raw count (``seen``) and Kneser-Ney ``count``."""
    length = col("length")
    suffixes = top_order_counts.withColumn(
        "length", explode(sequence(lit(1), lit(order)))
    )
    extended = suffixes.groupBy(
        "lang", "length", right("gram", length + 1).alias("longer")
    )
    extended = extended.agg(F.sum("seen").alias("times"))
    ngrams = extended.groupBy("lang", "length", right("longer", length).alias("gram"))
    count = when(length == order, F.sum("times")).otherwise(F.count("*"))
    ngrams = ngrams.agg(F.sum("times").alias("seen"), count.alias("count"))
    return ngrams.withColumn("context", left("gram", length - 1))


def _compute_discounts_and_cutoffs(counts: DataFrame, max_grams: int) -> DataFrame:
    """Compute the ``discount`` and pruning cutoff (``min_seen``) per language and n-gram length."""
    singletons, doubletons = (count_if(col("count") == n) for n in (1, 2))
    histogram = counts.groupBy("lang", "length", "seen")
    histogram = histogram.agg(
        F.count("*").alias("grams"), singletons.alias("once"), doubletons.alias("twice")
    )
    language_budget = max_grams // max(counts.select("lang").distinct().count(), 1)

    # The number of distinct counts grows only with the square root of the number of characters.
    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(desc("seen"))
    )
    histogram = histogram.withColumn("fits", cumulative_ngrams <= language_budget)
    singletons = F.sum("once")
    doubletons = F.sum("twice")
    discount = when(
        (singletons > 0) & (doubletons > 0), singletons / (singletons + 2 * doubletons)
    )
    summary = histogram.groupBy("lang", "length").agg(
        F.min(when(col("fits"), col("seen"))).alias("min_seen"),
        discount.otherwise(FALLBACK_DISCOUNT).alias("discount"),
    )
    return summary.dropna()

"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A node is a context of words, and its parent is the same context without its oldest word. The tree
is built level by level from counts over the whole corpus. A context is retained as a *state* only
if its next-word distribution diverges significantly from its parent's. Each token is scored by the
longest state that is a suffix of the preceding words.

The root assigns a word the probability (c + 0.5) / (N + 0.5 (V + 1)), reserving some mass for
unknown words. A state smooths the counts of its frequent next words towards its parent, and backs
off to the parent to distribute the remaining mass. Every distribution sums to one.

The tree stores each state's log probability as a delta from its parent's. The deltas along a
token's suffixes add up to its log probability in the longest state, so scoring is a sum of lookups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    lit,
    ln,
    log10,
    when,
)

from consort.llm.columns import digest, text_or_empty
from consort.llm.joins import lookup_join
from consort.llm.key_filters import KeyPredicate
from consort.llm.key_runs import group_into_runs
from consort.llm.key_tables import KeyOccurrences, sum_per_text
from consort.llm.ngrams import NgramCounter, Tokens
from consort.sources.scratch import chain_of_stages, staged


class SuffixTree(NamedTuple):
    """A fitted suffix tree, stored as a DataFrame so that it scales with the corpus.

    Attributes:
        entries: Log10 factors in ``value``, by ``key``. An n-gram's key maps to its context's
            delta for that specific word, plus the n-gram's backoff weight if it is a state.
            A word key's bitwise complement maps to its probability ratio to an unknown word.
            Every sub-n-gram of two or more words also has an entry, possibly with value 0, so
            a traversal can stop at the first missing n-gram.
        depth: The maximum number of words in a state.
        tokens: The number of training tokens.
        vocabulary: The number of distinct training tokens.
    """

    entries: DataFrame
    depth: int
    tokens: int
    vocabulary: int


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 4,
    min_gain: float | None = None,
    smoothing: float = 4.0,
) -> SuffixTree:
    """Fit a suffix tree to the full ``text`` of every row, with one corpus pass per level.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null
    or empty text yields only the end token. Duplicate rows are counted each time.

    Args:
        min_count: Minimum count of a word after a context to get its own probability estimate.
        min_gain: Divergence threshold, in nats per word meeting ``min_count``. A context's count
            times its Kullback-Leibler divergence from its parent must reach it. Defaults to half
            the logarithm of the token count, as in the Bayesian information criterion.
        smoothing: Weight of the parent's distribution in a state, as a pseudocount.
    """
    if max_depth < 0 or min_count < 1 or smoothing <= 0:
        raise ValueError(
            "max_depth must not be negative; min_count and smoothing must be positive"
        )
    with chain_of_stages() as stage_result:
        counter = NgramCounter(docs.select(text_or_empty("text").alias("text")))
        tree = _build_tree(counter, max_depth, min_count, min_gain, smoothing)
        return tree._replace(entries=stage_result(tree.entries, "tree"))


def _build_tree(
    counter: NgramCounter,
    max_depth: int,
    min_count: int,
    min_gain: float | None,
    smoothing: float,
) -> SuffixTree:
    unigrams = staged(counter.count(1, 1).select("key", "count"), "words")
    n_tokens, vocab_size = unigrams.agg(
        coalesce(F.sum("count"), lit(0)), F.count("*")
    ).first()
    if min_gain is None:
        min_gain = math.log(max(n_tokens, 1)) / 2

    count = col("count")
    parent_prob = col("parent")
    level = unigrams.withColumn(
        "p", (2 * count + 1) * _unknown_probability(n_tokens, vocab_size)
    )
    factors = [
        unigrams.select(
            bitwise_not("key").alias("key"), (2.0 * count + 1).alias("factor")
        )
    ]
    for depth in range(1, max_depth + 1):
        # Each join is the last step before a write, so AQE can split partitions skewed by common words.
        frequent = level.where(count >= min_count)
        parents = frequent.select(col("key").alias("suffix"), col("p").alias("parent"))
        ngrams = counter.count(depth + 1, min_count, frequent)
        ngrams = staged(ngrams.join(parents, "suffix").drop("suffix"), "grams")
        states = staged(
            _select_contexts(ngrams, frequent, min_gain, smoothing), "states"
        )

        state_prob = (count + smoothing * parent_prob) / (col("seen") + smoothing)
        probability = coalesce(state_prob, parent_prob)
        factor = state_prob / parent_prob / col("factor")
        level = ngrams.join(
            states.withColumnRenamed("key", "context"), "context", "left"
        )
        level = level.select(
            "key", "count", probability.alias("p"), factor.alias("factor")
        )
        level = staged(level, "level")
        level_entries = (
            level.fillna({"factor": 1.0}) if depth < max_depth else level.dropna()
        )
        factors += [
            level_entries.select("key", "factor"),
            states.select("key", "factor"),
        ]

    by_key = reduce(DataFrame.union, factors).groupBy("key")
    entries = by_key.agg(F.sum(log10("factor")).alias("value"))
    return SuffixTree(entries, max_depth, n_tokens, vocab_size)


def _unknown_probability(n_tokens: int, vocab_size: int) -> float:
    return 0.5 / (n_tokens + 0.5 * (vocab_size + 1))


def _select_contexts(
    ngrams: DataFrame, contexts: DataFrame, min_gain: float, smoothing: float
) -> DataFrame:
    """Return the contexts that pass the divergence test, pooling rare next words into one bucket."""
    count = col("count")
    frequent_stats = ngrams.groupBy(col("context").alias("key")).agg(
        F.count("*").alias("words"),
        F.sum(count).alias("covered"),
        F.sum("parent").alias("expected"),
        F.sum(count * ln(count / col("parent"))).alias("surprise"),
    )
    total_count = col("seen")
    rare_count = total_count - col("covered")
    rare_prob = greatest(1 - col("expected"), lit(1e-15))
    gain = col("surprise") - col("covered") * ln(total_count)
    gain += when(
        rare_count > 0, rare_count * ln(rare_count / total_count / rare_prob)
    ).otherwise(0.0)
    backoff_weight = (rare_count / rare_prob + smoothing) / (total_count + smoothing)
    candidates = frequent_stats.join(contexts.select("key", count.alias("seen")), "key")
    retained = candidates.where(gain >= min_gain * col("words"))
    return retained.select("key", "seen", backoff_weight.alias("factor"))


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Score each row's full ``text``. Null is treated as empty, and duplicates get equal results.

    A tree fitted to an empty corpus treats every word as unknown and scores every text as 0.

    Returns:
        The input rows with these columns, which replace any of the same name: ``n_tokens``;
        ``n_known``, the number of tokens seen in training; and ``base_score`` and ``score``, the
        log10 probability of the text under the root (unigram) model and the full tree.
    """
    extract_keys = partial(_uses, tree.depth)
    sums = staged(
        sum_per_text(docs, tree.entries, extract_keys, kinds=2, spread_by="doc_id"),
        "scores",
    )
    unknown_log_prob = math.log10(_unknown_probability(tree.tokens, tree.vocabulary))

    def build_score_columns(totals: Column) -> dict[str, Column]:
        base_score = totals["uses_0"] * unknown_log_prob + totals["sum_0"]
        return {
            "n_tokens": totals["uses_0"],
            "n_known": totals["hits_0"],
            "base_score": base_score,
            "score": base_score + totals["sum_1"],
        }

    return lookup_join(
        docs, digest(col("text")), sums, build_score_columns, spread_by="doc_id"
    )


def _uses(
    depth: int, texts: pa.Array, in_tree: KeyPredicate
) -> Iterator[KeyOccurrences]:
    """Yield the lookup keys for scoring ``texts``: kind 0 for the root, kind 1 for the states."""
    (counts, keys), *higher_orders = Tokens(texts).known_grams(depth + 1, in_tree)
    unigrams = group_into_runs(keys)
    unigram_occurrences = KeyOccurrences(1, counts, unigrams.keys, unigrams.ids)
    yield unigram_occurrences._replace(kind=0, keys=~unigrams.keys)
    yield unigram_occurrences
    yield from (KeyOccurrences(1, *ngrams) for ngrams in higher_orders)

"""Collocation mining: find phrases whose words tend to occur together rather than separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from consort.llm.columns import text_or_empty
from consort.llm.joins import lookup_join
from consort.llm.language_id import UNDETERMINED
from consort.llm.prefix_free import count_phrases, prefix_free_parse
from consort.operators.skew import slice_rows
from consort.sources.scratch import staged

# The score of a phrase whose parts only ever occur together.
MAX_SCORE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    subsumption_percent: int = 80,
    chunk_words: int = 32,
) -> DataFrame:
    """Find and score frequent phrases per ``lang``, using the full ``text`` of every document.

    ASCII letters are lowercased. Line breaks and ``.,;:!?`` delimit segments; spaces and tabs
    delimit words. A phrase is two or more consecutive words within a segment, and overlapping
    occurrences all count. Its score is the minimum Dice coefficient over all two-way splits, in
    millionths and rounded down. Ties use the first split. All arithmetic is exact.

    A null ``lang`` is treated as ``und``. Null and empty texts contribute nothing, duplicate rows
    are each counted, and other columns are ignored. Empty input produces no phrases.

    Args:
        min_count: Minimum number of occurrences of a phrase.
        subsumption_percent: A phrase is dropped if it is contained in a longer phrase that reaches
            ``min_count`` and at least this percentage of its count, even if the longer phrase is
            also dropped.
        chunk_words: Mean length of the chunks used for counting. Does not affect the result.

    Returns:
        One row per ``lang`` and ``phrase``, with its ``count``, the ``left_count`` and
        ``right_count`` of the selected split, the language's total ``words`` and the ``score``.
    """
    if max_words < 2 or min_count < 1 or chunk_words < 1:
        raise ValueError(
            "max_words must be at least 2; min_count and chunk_words at least 1"
        )
    language = coalesce(make_valid_utf8("lang"), lit(UNDETERMINED))
    texts = docs.select(language.alias("lang"), text_or_empty("text").alias("text"))
    counts, totals = count_phrases(
        prefix_free_parse(texts, max_words - 1, chunk_words), min_count
    )
    return score_phrases(counts, totals, subsumption_percent)


def score_phrases(
    counts: DataFrame, totals: DataFrame, subsumption_percent: int
) -> DataFrame:
    """Filter and score the output of ``count_phrases`` as described in ``mine_collocations``."""
    words = split("phrase", " ")
    split_pos = col("cut")
    phrases = _drop_subsumed_phrases(counts.where(size(words) > 1), subsumption_percent)
    splits = phrases.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))

    # Common words appear in many phrases, so these join keys are skewed.
    lookup = counts.select(array("lang", "phrase").alias("key"), "count")
    for count_col, word_offset in (
        ("left_count", split_pos),
        ("right_count", split_pos - size(words)),
    ):
        subphrase = call_function(
            "substring_index", col("phrase"), lit(" "), word_offset
        )
        splits = staged(splits, "cuts")
        join_key = array("lang", subphrase)
        splits = lookup_join(
            splits,
            join_key,
            lookup,
            lambda entry: {count_col: entry["count"]},
            spread_by="phrase",
        )

    denominator = _to_decimal("left_count") + _to_decimal("right_count")
    score = call_function(
        "div", _to_decimal("count") * (2 * MAX_SCORE), denominator
    ).alias("score")
    min_score_split = F.min(
        struct(score, split_pos, "left_count", "right_count")
    ).alias("weakest")
    scored = splits.groupBy("lang", "phrase", "count").agg(min_score_split)
    scored = staged(scored.select("lang", "phrase", "count", "weakest.*"), "scores")
    totals = staged(totals.withColumnRenamed("lang", "key"), "totals")
    scored = lookup_join(
        scored, col("lang"), totals, lambda entry: {"words": entry["words"]}, "phrase"
    )
    return scored.select(
        "lang", "phrase", "count", "left_count", "right_count", "words", "score"
    )


def get_top_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the top phrases per language by score, count and UTF-8 order, with a 1-based ``rank``.

    Ranking runs in rounds over salted buckets to avoid skew. A task ranks no more than one slice
    of a language (see ``slice_rows``) or a small multiple of ``top_n`` rows.
    """

    def select_top_n(df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy("lang", *salt)
        window = window.orderBy(desc("score"), desc("count"), "phrase")
        ranked = df.withColumn("rank", row_number().over(window).cast("long"))
        return ranked.where(col("rank") <= top_n)

    bucket_size = max(slice_rows(collocations.sparkSession), 4 * top_n)
    remaining_rows = collocations.count()
    while remaining_rows > bucket_size:
        num_buckets = -(-remaining_rows // bucket_size)
        salt = pmod(xxhash64("phrase", lit(remaining_rows)), lit(num_buckets))
        collocations = select_top_n(collocations, salt)
        remaining_rows = num_buckets * top_n
    return select_top_n(collocations)


def _drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    words = split("phrase", " ")
    start = col("first")
    length = col("length")
    subphrases = phrases.where(size(words) > 2)
    subphrases = subphrases.withColumn(
        "length", explode(sequence(lit(2), size(words) - 1))
    )
    subphrases = subphrases.withColumn(
        "first", explode(sequence(lit(1), size(words) - length + 1))
    )
    subphrases = subphrases.groupBy(
        "lang", array_join(F.slice(words, start, length), " ").alias("phrase")
    )
    joined = phrases.join(
        subphrases.agg(F.max("count").alias("outer")), ["lang", "phrase"], "left"
    )
    not_subsumed = isnull("outer") | (
        _to_decimal("outer") * 100 < _to_decimal("count") * percent
    )
    return joined.where(not_subsumed).drop("outer")


def _to_decimal(count_col: str) -> Column:
    return col(count_col).cast("decimal(20, 0)")

"""Match passages to licence templates by the cosine similarity of sparse TF-IDF vectors.

A *term* is a unigram or bigram. Similarity is computed by joining on terms, with native Spark
expressions. IDF weights come from the templates, so a match does not depend on other files.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sqrt,
    struct,
    transform,
)

from consort.llm.columns import digest
from consort.llm.joins import lookup_join
from consort.sources.scratch import staged

# Words that commonly surround a licence name but do not help identify it.
STOP_WORDS = """
    a an and are available code content distributed file identifier is it licensed of program
    project released software spdx terms the this to v version work
""".split()

# Upper bound on tf ** 2 / count, where tf = 1 + ln(count).
_MAX_WEIGHT_PER_OCCURRENCE = 4 / math.e


def plain(text: Column) -> Column:
    """Lowercase the text, normalize the spelling of "license", and rewrite "GPLv3" as "gpl 3"."""
    text = replace(lower(text), lit("licenc"), lit("licens"))
    return replace(text, lit("gplv"), lit("gpl "))


def words_of(plain_text: Column) -> Column:
    """Tokenize into words and numbers, dropping stop words and normalizing "3.0" to "3"."""
    tokens = regexp_extract_all(
        plain_text, lit(r"(\p{L}+|[0-9]+(?:\.[1-9])?)(?:\.0)?"), 1
    )
    return F.filter(tokens, lambda token: ~token.isin(STOP_WORDS))


def extract_terms(words: Column) -> Column:
    """Return unigrams, then bigrams. ``words`` should be a column reference or lambda argument."""
    bigrams = transform(words, lambda word, i: concat_ws(" ", word, get(words, i + 1)))
    return concat(words, F.slice(bigrams, 1, greatest(size(words) - 1, lit(0))))


def passage_key(words: Column | str) -> Column:
    """Return the join key that identifies a passage in the result of ``TemplateIndex.matches``."""
    return digest(array_join(words, " "))


class TemplateIndex:
    """An inverted index of the L2-normalized TF-IDF vectors of licence templates.

    A passage *matches* a template if their cosine similarity reaches ``min_similarity``, they share
    at least two terms (one for a single-term template), and the passage contains the licence
    version whenever the template does.
    """

    def __init__(
        self,
        spark: SparkSession,
        templates: Mapping[str, Sequence[str]],
        min_similarity: float,
    ) -> None:
        self._least = min_similarity
        records = [(name, text) for name, texts in templates.items() for text in texts]
        self._unseen = 1 + math.log(1 + len(records))
        records_array = lit([list(record) for record in records]).cast(
            "array<array<string>>"
        )
        df = spark.range(1, numPartitions=1).select(
            posexplode(records_array).alias("number", "own")
        )
        name, text = col("own")[0], col("own")[1]
        version = get(words_of(regexp_extract(name, r"-([0-9]+\.[0-9]+)", 1)), 0)
        template_id = struct("number", name.alias("license"), version.alias("version"))
        terms = _term_frequencies(
            df.select(template_id.alias("id"), words_of(plain(text)).alias("words"))
        )

        doc_freq = count("*").over(Window.partitionBy("term"))
        template_window = Window.partitionBy("id")
        terms = terms.withColumn("idf", self._unseen - ln(1 + doc_freq))
        weight = col("tf") * col("idf")
        is_version = col("term").eqNullSafe(col("id.version"))
        template = struct(
            "id.number",
            "id.license",
            count("*").over(template_window).alias("terms"),
            bool_or(is_version).over(template_window).alias("has_version"),
        )
        posting = struct(
            template.alias("template"),
            (weight / sqrt(F.sum(weight**2).over(template_window))).alias("weight"),
            is_version.alias("is_version"),
        )
        postings = terms.withColumn("posting", posting).groupBy(
            col("term").alias("key"), "idf"
        )
        self._index = staged(
            postings.agg(collect_list("posting").alias("postings")), "templates"
        )

    def unknown(self, terms: Column) -> Column:
        """Return the terms that do not appear in any template."""
        vocabulary = sorted({posting.key for posting in self._postings})
        return F.filter(terms, lambda term: ~term.isin(vocabulary))

    def has_key_word(self, words: Column) -> Column:
        """Check for a template keyword. If false, no passage built from ``words`` can match.

        A template's keyword is its version. Without a version, its words are selected longest
        first, until the remaining terms are too few or have too little weight to match.
        """
        return exists(words, lambda word: word.isin(self._key_words))

    def could_match(self, parts: Column) -> Column:
        """Prefilter a passage: false only if all its similarities are below ``min_similarity``.

        Cosine similarity is bounded by the known terms' share of the vector norm. The bound
        assumes the maximum weight for known terms and the minimum for unknown terms.

        Args:
            parts: The passage as structs of ``words`` and their ``unknown`` terms. A bigram that
                spans two parts is treated as known.
        """
        unknown_terms = flatten(parts["unknown"])
        max_known_idf = self._unseen - math.log(2)
        n_known = 2 * size(flatten(parts["words"])) - 1 - size(unknown_terms)
        known_sq_norm = n_known * (_MAX_WEIGHT_PER_OCCURRENCE * max_known_idf**2)
        unknown_sq_norm = size(array_distinct(unknown_terms)) * self._unseen**2
        return known_sq_norm * (1 - self._least**2) >= unknown_sq_norm * self._least**2

    def matches(self, passages: DataFrame) -> DataFrame:
        """Deduplicate on ``words`` and return each match's ``key``, ``license`` and ``similarity``."""

        def apply_idf(entry: Column) -> dict[str, Column]:
            idf = coalesce(entry["idf"], lit(self._unseen))
            return {"own": col("tf") * idf, "postings": entry["postings"]}

        deduped = (
            passages.select("words").distinct().withColumn("id", passage_key("words"))
        )
        terms = lookup_join(
            _term_frequencies(deduped),
            col("term"),
            self._index,
            apply_idf,
            spread_by="id",
        )
        norm = sqrt(F.sum(col("own") ** 2).over(Window.partitionBy("id")))
        terms = terms.withColumn("own", col("own") / norm)
        shared_terms = terms.select(col("id").alias("key"), "own", inline("postings"))
        similarities = shared_terms.groupBy("key", "template").agg(
            F.round(F.sum(col("own") * col("weight")), 9).alias("similarity"),
            count("*").alias("shared"),
            bool_or("is_version").alias("names_version"),
        )
        return (
            similarities.where(col("similarity") >= self._least)
            .where("shared >= least(template.terms, 2)")
            .where("names_version OR NOT template.has_version")
            .select("key", "template.license", "similarity")
        )

    @cached_property
    def _postings(self) -> list[Row]:
        """All postings. Small enough to collect, since the templates came from the driver."""
        return self._index.select("key", inline("postings")).collect()

    @cached_property
    def _key_words(self) -> list[str]:
        keywords = {row.key for row in self._postings if row.is_version}
        vectors = defaultdict(dict)
        for posting in self._postings:
            if not posting.template.has_version:
                vectors[posting.template.number][posting.key] = posting.weight
        for remaining in vectors.values():
            min_terms = min(len(remaining), 2)
            words = sorted(term for term in remaining if " " not in term)
            for word in sorted(words, key=len, reverse=True):
                if (
                    len(remaining) < min_terms
                    or math.hypot(*remaining.values()) < self._least - 1e-6
                ):
                    break
                keywords.add(word)
                remaining = {
                    term: weight
                    for term, weight in remaining.items()
                    if word not in term.split()
                }
        return sorted(keywords)


def _term_frequencies(passages: DataFrame) -> DataFrame:
    """Compute the sublinear term frequency ``tf``, 1 + ln(count), per ``id`` and ``term``."""
    terms = passages.select("id", explode(extract_terms(col("words"))).alias("term"))
    return terms.groupBy("id", "term").agg((1 + ln(count("*"))).alias("tf"))

"""Tests for character n-gram models and language identification, using synthetic languages."""

from __future__ import annotations

import math
import random
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from consort.llm.fitting import SampleBound
from consort.llm.kneser_ney import (
    ALPHABET_SIZE,
    FALLBACK_DISCOUNT,
    fit_character_models,
    iter_ngram_probabilities,
)
from consort.llm.language_id import fit_language_identifier, identify_languages
from consort.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
NO_CALIBRATION = SampleBound(rows=0)
SYLLABLES = {
    "north": "ka ri to ne su kat rin",
    "south": "lo mé bu na çi lom bué",
    "east": "да ми ро ку ле дам",
    "unknown": "xq zw vk jx qz tz",
}


def generate_text(language: str, seed: int, num_words: int = 30) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


class ReferenceKneserNey:
    """Dictionary-based reference implementation of a Kneser-Ney model for one language."""

    def __init__(self, texts: list, order: int, max_grams: float = math.inf) -> None:
        self.order = order
        self.seen = Counter(
            g[n:] for text in texts for g in self.grams(text) for n in range(order)
        )
        self.counts = Counter(gram[1:] for gram in self.seen if len(gram) > 1)
        self.counts.update(
            {gram: n for gram, n in self.seen.items() if len(gram) == order}
        )
        sorted_counts = sorted(self.seen.values(), reverse=True)
        self.too_rare = (
            sorted_counts[max_grams] if max_grams < len(sorted_counts) else 0
        )

    def grams(self, text: str | None) -> list[str]:
        chars = (
            c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
            for c in text or ""
        )
        padded = " " * (self.order - 1) + "".join(
            f"{word} " for word in "".join(chars).split()
        )
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, gram: str) -> float:
        if not gram:
            return 1 / ALPHABET_SIZE
        order_counts = {
            other: n for other, n in self.counts.items() if len(other) == len(gram)
        }
        n1, n2 = (list(order_counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else FALLBACK_DISCOUNT
        context_counts = {
            other: n for other, n in order_counts.items() if other[:-1] == gram[:-1]
        }
        retained_counts = {
            g: n for g, n in context_counts.items() if self.seen[g] > self.too_rare
        }
        probs = {
            g: (n - discount) / sum(context_counts.values())
            for g, n in retained_counts.items()
        }
        return probs.get(gram, 0) + (1 - sum(probs.values())) * self.probability(
            gram[1:]
        )

    def cross_entropy(self, text: str) -> float:
        grams = Counter(self.grams(text))
        return (
            -sum(n * math.log2(self.probability(g)) for g, n in grams.items())
            / grams.total()
        )


@pytest.mark.parametrize(("order", "max_grams"), [(1, 10**6), (4, 10**6), (5, 150)])
def test_cross_entropy_and_predictions_match_reference_on_edge_cases(
    spark, order, max_grams
):
    languages = ("east", "north", "south")
    train_rows = [
        (lang, generate_text(lang, seed, 8)) for lang in languages for seed in (1, 1, 2)
    ]
    train_rows += [("north", text) for text in EDGE_CASE_TEXTS] + [
        (None, "zzz"),
        ("mute", "12 34"),
    ]
    models = {
        lang: ReferenceKneserNey(
            [t for label, t in train_rows if label == lang], order, max_grams // 3
        )
        for lang in languages
    }
    texts = [
        *EDGE_CASE_TEXTS,
        "42 ́",
        "İ",
        *(generate_text(lang, 5, 4).title() for lang in SYLLABLES),
    ] * 2
    texts.append("Karito, lomé! " * 100_000)

    train_df = with_conflicting_columns(
        table(spark, train_rows, LABELLED_SCHEMA), "gram"
    ).repartition(3)
    identifier = fit_language_identifier(train_df, order, max_grams, NO_CALIBRATION)
    docs_df = with_conflicting_columns(
        table(spark, [(None, text) for text in texts], LABELLED_SCHEMA), "score"
    )
    rows = identify_languages(docs_df, identifier).collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.text for row in rows] == texts
    for row in rows:
        if not any(character.isalpha() for character in row.text or ""):
            assert (row.language, row.nearest_language, row.score) == ("und", "und", 0)
            continue
        entropies = {
            lang: model.cross_entropy(row.text) for lang, model in models.items()
        }
        assert row.language == row.nearest_language == min(entropies, key=entropies.get)
        assert (
            row.cross_entropy == pytest.approx(min(entropies.values()))
            and 1 / 3 <= row.score <= 1
        )


@pytest.mark.parametrize("max_grams", [10**6, 40])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_grams):
    train_df = table(spark, [("north", generate_text("north", 1))], LABELLED_SCHEMA)
    [tables] = fit_character_models(train_df, 3, max_grams).tables
    assert sum(keys.size for (keys, _), _ in tables) <= max_grams
    for context in ("  ", "ka", "a ", "zz"):
        grams = np.array(
            [[*map(ord, context), last] for last in range(ALPHABET_SIZE)], np.uint32
        )
        assert next(iter_ngram_probabilities([tables], grams)).sum() == pytest.approx(1)


def test_rejects_all_unknown_languages_and_known_ones_at_reject_rate(spark):
    def build_labelled_df(languages: list[str], seeds: range):
        rows = [
            (lang, generate_text(lang, seed, 3 + seed % 50))
            for lang in languages
            for seed in seeds
        ]
        return table(spark, rows, LABELLED_SCHEMA)

    identifier = fit_language_identifier(
        build_labelled_df(["north", "south"], range(2000))
    )
    test_df = build_labelled_df(
        ["north", "south", "unknown", "east"], range(5000, 5500)
    )
    rows = identify_languages(test_df, identifier, reject_rate=0.05).collect()
    rejected = Counter(row.lang for row in rows if row.language == "und")
    assert rejected["unknown"] == rejected["east"] == 500
    assert 25 <= rejected["north"] + rejected["south"] <= 80
    assert all(row.nearest_language == row.lang for row in rows[:1000])


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    tied_df = table(spark, [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA)
    [row] = identify_languages(
        tied_df.limit(1), fit_language_identifier(tied_df)
    ).collect()
    assert (row.language, row.score) == ("a", 0.5)
    untrained_model = fit_language_identifier(tied_df.limit(0))
    assert identify_languages(tied_df, untrained_model).first()[2:5] == (
        "und",
        "und",
        0,
    )
    assert identify_languages(tied_df.limit(0), untrained_model).collect() == []


def test_identifies_held_out_documents_without_label_leakage(spark, tables, tmp_path):
    docs_df = read_table(spark, tables, "documents")
    labels = dict(docs_df.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "secret").otherwise(
        col("lang")
    )
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = document_languages(spark, str(tmp_path)).collect()
    assert len(rows) == len(labels) and {row.lang_pred for row in rows} <= {
        *labels.values(),
        "und",
    }
    assert sorted(row.doc_id for row in rows if row.held_out) == sorted(held_out_ids)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )

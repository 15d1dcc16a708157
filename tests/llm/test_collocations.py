"""Test collocation mining with prefix-free parsing. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from consort.llm.collocations import (
    get_top_collocations,
    mine_collocations,
    score_phrases,
)
from consort.llm.prefix_free import prefix_free_parse
from consort.llm.queries import read_table, top_collocations
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_in_duckdb,
    prose,
    table,
    with_conflicting_columns,
)

TEXTS_SCHEMA = "lang string, text string"


def reference_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            totals[language] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (language, words[i : i + size])
                    for i in range(len(words) - size + 1)
                )

    frequent = {key: count for key, count in counts.items() if count >= min_count}
    subsumed = {
        (language, words[start:end])
        for (language, words), count in frequent.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
        if end - start < len(words)
        and 100 * count >= 80 * counts[language, words[start:end]]
    }
    collocations = set()
    for (language, words), count in frequent.items():
        positions = range(1, len(words))
        splits = [
            (counts[language, words[:k]], counts[language, words[k:]])
            for k in positions
        ]
        if splits and (language, words) not in subsumed:
            weakest_split = min(
                splits, key=lambda split: 2_000_000 * count // sum(split)
            )
            score = 2_000_000 * count // sum(weakest_split)
            collocations.add(
                (
                    language,
                    " ".join(words),
                    count,
                    *weakest_split,
                    totals[language],
                    score,
                )
            )
    return collocations


def make_messy_rows() -> list[tuple]:
    rng = random.Random(5)
    parts = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "new york",
        "once upon a time",
        "x y",
        "\x00",
        "𝔘",
        "ﬁ",
    ]
    separators = [" "] * 12 + ["  ", "\t", ".", ", ", " ; ", "\n", "\x0b", "?!"]

    def make_text() -> str:
        return "".join(
            rng.choice(parts) + rng.choice(separators) for _ in range(rng.randrange(60))
        )

    rows = [
        (rng.choice(["en", "en", "", None, "und"]), make_text()) for _ in range(120)
    ]
    return (
        rows
        + rows[:30]
        + [("en", text) for text in EDGE_CASE_TEXTS]
        + [("fr", "la " * 400_000)]
    )


@pytest.mark.parametrize(
    ("max_words", "chunk_words"), [(4, 1), (4, 5), (2, 3), (3, 10**9)]
)
def test_collocations_match_reference_for_any_chunk_size(spark, max_words, chunk_words):
    rows = make_messy_rows()
    docs = with_conflicting_columns(
        table(spark, rows, TEXTS_SCHEMA), "phrase", "overlap"
    ).repartition(3)
    actual = mine_collocations(
        docs, max_words, min_count=4, chunk_words=chunk_words
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_collocations(rows, max_words, 4)
    )


def test_top_collocations_match_reference_when_hot_keys_span_partitions(stressed):
    rows = make_messy_rows()
    collocations = mine_collocations(table(stressed, rows, TEXTS_SCHEMA), min_count=4)
    ranks, expected = Counter(), []
    for row in sorted(
        reference_collocations(rows, 4, 4), key=lambda r: (-r[6], -r[2], r[1].encode())
    ):
        ranks[row[0]] += 1
        expected += [(*row, ranks[row[0]])] * (ranks[row[0]] <= 12)
    assert sorted(
        map(tuple, get_top_collocations(collocations, 12).collect())
    ) == sorted(expected)


def test_dictionary_deduplicates_shared_passage(spark):
    passage = prose(0, lines=40)
    texts = [
        ("en", f"{prose(n, 1, n)} {passage} {prose(-n, 1, 3)}") for n in range(1, 21)
    ]
    dictionary = prefix_free_parse(
        table(spark, texts, TEXTS_SCHEMA), window=3, modulus=8
    )
    assert dictionary.text_bytes < 3 * len(passage)
    word_counts = [
        (len(c.text.split()) - c.overlap) * c.frequency
        for c in dictionary.chunks.collect()
    ]
    assert sum(word_counts) == sum(len(text.split()) for _, text in texts)


def test_scores_avoid_int64_overflow_and_ties_use_first_split(spark):
    base = 2**62
    offsets = {"a b c": -base // 2, "a b": 1, "b c": 0, "a": 7, "b": 9, "c": 8}
    rows = [("en", phrase, base + offset) for phrase, offset in offsets.items()]
    counts = table(spark, rows, "lang string, phrase string, count long")
    totals = table(spark, [("en", 2**63 - 1)], "lang string, words long")
    rows = {row.phrase: row for row in score_phrases(counts, totals, 80).collect()}
    assert {phrase: row.score for phrase, row in rows.items()} == {
        "a b": 999_999,
        "b c": 999_999,
        "a b c": 499_999,
    }
    assert (rows["a b c"].left_count, rows["a b c"].right_count) == (base + 7, base)


def test_input_without_words_returns_no_collocations(spark):
    for rows in ([], [(None, None), ("en", " . ")]):
        assert (
            get_top_collocations(
                mine_collocations(table(spark, rows, TEXTS_SCHEMA)), 5
            ).collect()
            == []
        )


def test_sample_collocations_match_reference_sql(spark, tables):
    expected = run_in_duckdb(
        "top_collocations", documents=read_table(spark, tables, "documents")
    )
    assert expected.num_rows > 100
    assert_same_rows(top_collocations(spark, tables), expected)

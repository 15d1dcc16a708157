"""Tests for the probabilistic suffix tree."""

from __future__ import annotations

import random
import zlib

import pytest

from consort.llm.queries import language_model_scores, read_table
from consort.llm.suffix_tree import fit_suffix_tree, score_texts
from consort.operators.lookups import BROADCAST_BYTES_SETTING
from consort.session import session_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.sessions import create_session

SETTINGS = 3, 3, 1.5, 2.0
PHRASES = ["a b c d", "x b c y", "c", "B e", "f", "a"]


def phrases(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choices(PHRASES, k=rng.randrange(12)))


TRAINING = [*map(phrases, range(80)), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
REFERENCE_TREE = brute_force.SuffixTree(TRAINING, *SETTINGS)


def test_states_are_informative_contexts_and_distributions_sum_to_one():
    assert ("x", "b", "c") in REFERENCE_TREE.states and (
        "f",
        "x",
    ) not in REFERENCE_TREE.states
    for context in REFERENCE_TREE.following:
        words = [*REFERENCE_TREE.root, "unknown"]
        assert sum(
            REFERENCE_TREE.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_scores_match_reference_tree_for_any_broadcast_threshold(spark):
    session = create_session(spark, {BROADCAST_BYTES_SETTING: "64"})
    tree = fit_suffix_tree(
        with_conflicting_columns(documents(session, TRAINING)), *SETTINGS
    )
    texts = [
        *map(phrases, range(70, 100)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "new x b c y " * 3000,
    ]
    docs_df = with_conflicting_columns(
        documents(session, texts, [None] * len(texts)), "score"
    )
    for threshold in ("1000000", str(tree.entries.count() * 8), "64"):
        with session_settings(session, {BROADCAST_BYTES_SETTING: threshold}):
            rows = score_texts(docs_df, tree).collect()
        assert_conflicting_columns_preserved(rows)
        assert len(rows) == len(texts)
        for row in rows:
            in_vocab = [
                word in REFERENCE_TREE.root
                for word in brute_force.lowercase_words(row.text)
            ]
            assert (row.n_tokens, row.n_known) == (len(in_vocab) + 1, sum(in_vocab) + 1)
            assert row.base_score == pytest.approx(REFERENCE_TREE.base_score(row.text))
            assert row.score == pytest.approx(REFERENCE_TREE.score(row.text))


def test_empty_tables(spark):
    tree = fit_suffix_tree(documents(spark, []), max_depth=1)
    [row] = score_texts(documents(spark, ["word " * 400_000]), tree).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (400_001, 0, 0, 0)
    assert score_texts(documents(spark, []), tree).collect() == []


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, small_tables):
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    unigram_model = brute_force.SuffixTree(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 0, 1, 1, 1
    )
    rows = language_model_scores(spark, small_tables).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {unigram_model.tokens}
    expected = [unigram_model.base_score(texts[row.doc_id]) for row in rows]
    assert [row.base_score for row in rows] == pytest.approx(expected)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0

"""Tests for word hashing and sharded n-gram counting."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from consort.llm import ngrams
from consort.llm.ngrams import NO_KEY, NgramCounter, Tokens, hash_words
from consort.llm.words import Words
from tests.llm.brute_force import lowercase_words
from tests.llm.corpora import documents, prose


def _hashes(texts):
    return hash_words(Words(pa.array(texts, pa.string()))).tolist()


@settings(deadline=None)
@given(st.lists(st.text("ab\0é  ", max_size=60), max_size=8))
def test_word_hash_is_independent_of_context(texts):
    words = [word for text in texts for word in text.split(" ") if word]
    hashes = _hashes(texts)
    assert hashes == [_hashes([word])[0] for word in words]
    assert len(set(hashes)) == len(set(words))


def test_word_hash_depends_on_every_byte_and_its_position():
    mutated = [
        "a" * i + "b" + "a" * (size - i) for size in range(40) for i in range(size + 1)
    ]
    padded = ["c" + "\0" * size for size in range(20)]
    swapped = [
        "".join(letter * 8 for letter in order)
        for order in ("xyz", "xzy", "yxz", "zyx")
    ]
    long_words = ["q" * 1_000_000 + suffix for suffix in "rs"]
    words = mutated + padded + swapped + long_words
    assert len(set(_hashes([" ".join(words)]))) == len(words)


@settings(deadline=None)
@given(*[st.lists(st.text("ab  ", max_size=30), min_size=1, max_size=5)] * 2)
def test_pruned_search_finds_all_known_ngrams(train_texts, texts):
    known_keys = np.setdiff1d(list(Tokens(pa.array(train_texts)).grams(5)), NO_KEY)
    tokens = Tokens(pa.array(texts))
    text_indices = np.repeat(np.arange(len(texts)), tokens.counts)
    _, *matched_grams = tokens.known_grams(5, lambda keys: np.isin(keys, known_keys))
    _, *all_grams = tokens.grams(5)
    for (counts, keys), all_keys in zip(matched_grams, all_grams, strict=True):
        is_known = np.isin(all_keys, known_keys)
        assert keys.tolist() == all_keys[is_known].tolist()
        assert (
            counts.tolist()
            == np.bincount(text_indices[is_known], minlength=len(texts)).tolist()
        )


def test_shard_count_scales_with_distinct_keys_not_text_size(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_TALLY_GRAMS", 100)
    low_cardinality = "word " * 100_000
    high_cardinality = " ".join(map(str, range(4999)))
    shard_counts = [
        NgramCounter(documents(spark, [text])).shards_for(1)
        for text in (low_cardinality, high_cardinality)
    ]
    assert shard_counts == [1, 50]


def test_counts_are_exact_with_multi_stage_shuffle(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_TALLY_GRAMS", 16)
    monkeypatch.setattr(ngrams, "_FAN_OUT", 3)
    texts = [prose(seed) for seed in range(9)]
    counts = Counter(word for text in texts for word in [*lowercase_words(text), None])
    counter = NgramCounter(documents(spark, texts).repartition(3))
    assert len(ngrams._plan_shuffle_stages(counter.shards_for(1))) == 3
    actual = [row["count"] for row in counter.count(1, min_count=2).collect()]
    assert sorted(actual) == sorted(count for count in counts.values() if count >= 2)

"""Tests that key table sums do not depend on how the texts and the table are partitioned."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from consort.llm import key_tables
from consort.llm.columns import digest
from consort.llm.key_filters import build_bloom_filter
from consort.llm.key_runs import distinct_keys, group_into_runs
from consort.llm.key_tables import KeyOccurrences, sum_per_text
from consort.llm.packing import pack_columns, unpack_numbers
from consort.llm.words import Words
from consort.operators.lookups import BROADCAST_BYTES_SETTING
from tests.sessions import get_physical_plan, create_session

VALUES = {f"w{number}": number / 8 for number in range(0, 400, 2)}
LONGS = st.integers(-(2**63), 2**63 - 1)


def _sums(session, texts, values):
    def iter_occurrences(batch, key_filter):
        words = Words(batch)
        yield KeyOccurrences(0, words.counts, words.hashes.view(np.int64))

    def hash_word(word):
        return int.from_bytes(xxhash.xxh64_digest(word.encode()), signed=True)

    docs_df = session.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    entries = [(hash_word(word), value) for word, value in values.items()]
    lookup_df = session.createDataFrame(entries, "key long, value double")
    return docs_df, sum_per_text(
        docs_df, lookup_df, iter_occurrences, kinds=1, spread_by="doc_id"
    )


def _random_texts():
    rng = random.Random(3)
    lengths = [*(rng.randrange(60) for _ in range(80)), 300_000]
    texts = [
        " ".join(f"w{rng.randrange(500)}" for _ in range(length)) for length in lengths
    ]
    return [*texts, *[texts[0]] * 40, None, ""]


@pytest.mark.parametrize(
    "texts",
    [_random_texts(), ["only unknown words", None], []],
    ids=["mixed", "unknown", "empty"],
)
def test_sums_match_brute_force(either, stressed, texts, monkeypatch):
    if either is stressed:
        monkeypatch.setattr(key_tables, "_BLOCK_BYTES", 100_000)
        monkeypatch.setattr(key_tables, "_SHARD_KEYS", 16)
    docs_df, sums_df = _sums(either, texts, VALUES)
    result_df = docs_df.join(
        sums_df, digest(docs_df["text"]) == sums_df["key"]
    ).orderBy("doc_id")
    words_per_text = [(text or "").split() for text in texts]
    hits_per_text = [
        [VALUES[word] for word in words if word in VALUES] for words in words_per_text
    ]
    expected = [
        (len(words), len(hits), sum(hits))
        for words, hits in zip(words_per_text, hits_per_text)
    ]
    assert result_df.select("uses_0", "hits_0", "sum_0").collect() == expected


def test_sharded_lookup_shuffles_texts_once(stressed, monkeypatch):
    plans = []

    def capture_plan(df, label):
        df.collect()
        plans.append(get_physical_plan(df).partition("== Initial Plan ==")[0])
        return df

    monkeypatch.setattr(key_tables, "staged", capture_plan)
    _sums(stressed, list(VALUES), VALUES)
    # Each pass has four shuffles: texts, lookup requests, table shards and lookup responses.
    assert plans and all(plan.count("- Exchange") == 4 for plan in plans)
    assert all("ReusedExchange" in plan for plan in plans)


@settings(deadline=None)
@given(st.lists(LONGS, unique=True), st.lists(LONGS))
@example([], [-1, 0])
@example([-1], [0])
@example([0, -1], [1, -2])
def test_range_index_finds_exactly_the_indexed_keys_for_any_distribution(
    indexed_keys, other_keys
):
    indexed_keys = sorted(indexed_keys, key=lambda key: key % 2**64)
    range_index = key_tables._KeyRangeIndex(np.array(indexed_keys, np.int64))
    probe_keys = [*other_keys, *indexed_keys]
    matches = range_index.find(np.array(probe_keys, np.int64))
    expected = [
        (i, indexed_keys.index(key))
        for i, key in enumerate(probe_keys)
        if key in indexed_keys
    ]
    assert list(zip(*matches)) == expected


@settings(deadline=None)
@given(st.lists(LONGS | st.integers(-4, 4)))
@example([])
@example([3, 1, 3, 2, 1, -1, -2, -1])
@example(list(range(300, 0, -1)))
def test_grouping_is_exact_for_keys_differing_only_in_low_bits(keys):
    runs = group_into_runs(np.array(keys, np.int64))
    expected = sorted(set(keys), key=lambda k: k % 2**64)
    assert (
        runs.keys.tolist()
        == distinct_keys(np.array(keys, np.int64)).tolist()
        == expected
    )
    assert runs.keys[runs.ids].tolist() == keys
    assert runs.sizes.tolist() == [keys.count(key) for key in expected]


def test_packing_preserves_values_and_order_within_each_shard():
    packed = pack_columns(
        "shard", np.array([300, 0, 300, 7]), values=np.array([1.5, 2.5, 3.5, 4.5])
    )
    assert packed["shard"].to_pylist() == [0, 7, 300]
    values = unpack_numbers(pa.chunked_array([packed["values"]]), np.float64)
    assert values.tolist() == [2.5, 4.5, 1.5, 3.5]


@pytest.mark.parametrize(
    ("limit", "passing"), [(1 << 20, 0.01), (1 << 15, 0.5), (0, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_expected_false_positives(
    spark, limit, passing
):
    keys, absent_keys = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 20_000))
    session = create_session(spark, {BROADCAST_BYTES_SETTING: str(limit)})
    might_contain = build_bloom_filter(session.createDataFrame(pa.table({"key": keys})))
    assert might_contain(keys).all() and might_contain(
        absent_keys
    ).mean() == pytest.approx(passing, abs=0.02)

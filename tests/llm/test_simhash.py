"""Tests for SimHash fingerprints, the trie join and near-duplicate grouping."""

from __future__ import annotations

import random

import pytest

from consort.llm.queries import read_table, simhash_groups
from consort.llm.simhash import drop_near_duplicates, near_duplicate_groups
from consort.llm.trie_join import hamming_links
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    table,
    with_conflicting_columns,
)

ALL_BITS = (1 << 64) - 1


@pytest.mark.parametrize(("distance", "task_keys"), [(3, 100_000), (3, 150), (4, 4000)])
def test_hamming_links_match_brute_force_for_any_trie_partitioning(
    spark, distance, task_keys
):
    rng = random.Random(distance)
    hot_prefix = rng.getrandbits(12) << 52
    keys = {0, 7, ALL_BITS, ALL_BITS >> 1}
    for chain in range(90):
        key = rng.getrandbits(64) if chain % 2 else hot_prefix | rng.getrandbits(52)
        for _ in range(8):
            key ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
            keys.add(key)
    signed_keys_df = table(
        spark, [(key - (key >> 63 << 64),) for key in keys], "key long"
    )

    groups = {key: {key} for key in keys}
    for src, dst in hamming_links(signed_keys_df, distance, task_keys).collect():
        merged = groups[src & ALL_BITS] | groups[dst & ALL_BITS]
        groups.update(dict.fromkeys(merged, merged))
    assert {key: min(groups[key]) for key in keys} == brute_force.hamming_groups(
        keys, distance
    )


def test_sample_documents_match_brute_force(spark, tables):
    docs = read_table(spark, tables, "documents").collect()
    fingerprints = {row.doc_id: brute_force.simhash(row.text) for row in docs}
    groups = brute_force.hamming_groups(set(fingerprints.values()), 3)
    min_doc_ids = {
        groups[bits]: doc_id
        for doc_id, bits in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{bits:016x}", min_doc_ids[groups[bits]])
        for doc_id, bits in fingerprints.items()
    ]
    assert sorted(simhash_groups(spark, tables).collect()) == sorted(expected)


def test_near_duplicate_groups_handles_edge_cases(spark):
    long_text = prose(1, 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two  words",
        long_text,
        f"{long_text} more",
        "alone",
        "one",
    ]
    ids = [*range(10), None, 3]
    docs_df = with_conflicting_columns(documents(spark, texts, ids), "fingerprint")
    rows = near_duplicate_groups(docs_df).collect()
    expected = zip(
        ids, map(brute_force.simhash, texts), [0, 0, 0, 3, 4, 5, 6, 4, 8, 8, None, 3]
    )
    actual = [
        (row.doc_id, row.fingerprint & ALL_BITS, row.component_id) for row in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(stressed):
    original = prose(1, 60)
    edits = (f"{original} {prose(n, 1, 2)}" for n in range(99))
    fingerprint = brute_force.simhash(original)
    near_duplicate = next(
        edit
        for edit in edits
        if 0 < (brute_force.simhash(edit) ^ fingerprint).bit_count() <= 3
    )
    texts = [
        near_duplicate,
        *[original] * 30,
        prose(2),
        prose(2),
        prose(3),
        prose(3),
        prose(4),
        None,
        "",
    ]
    ids = [1, *range(10, 39), None, 50, 50, None, None, 10, 61, 60]
    docs_df = with_conflicting_columns(
        documents(stressed, texts, ids), "fingerprint", "rank", "wins"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = deduplicated_df.collect()
    assert_conflicting_columns_preserved(rows)
    assert deduplicated_df.columns == docs_df.columns and len(rows) == 5
    expected = {
        (1, near_duplicate),
        (50, prose(2)),
        (None, prose(3)),
        (10, prose(4)),
        (60, ""),
    }
    assert {(row.doc_id, row.text) for row in rows} == expected

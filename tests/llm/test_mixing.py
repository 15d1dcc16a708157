"""Tests for mixing sources according to target weights."""

from __future__ import annotations

import math
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from consort.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from consort.llm.queries import mixed_corpus, read_table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    table,
    with_conflicting_columns,
)


def sources(spark, **sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return table(
        spark,
        [(doc_id, "text", "en", name, 4) for doc_id, name in enumerate(names)],
        DOCUMENTS_SCHEMA,
    )


def quantile(mean, probability):
    count, cdf = -1, 0.0
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


def test_mixed_corpus_matches_reference_sampling_and_order(spark, small_tables):
    def hash_to_uniform(doc, *extra_parts):
        state = 42
        for part in (
            bytes(4),
            struct.pack("<q", doc.doc_id),
            doc.source.encode(),
            *extra_parts,
        ):
            state = xxhash.xxh64_intdigest(part, state)
        return (state >> 11) / 2**53

    docs = read_table(spark, small_tables, "documents").collect()
    source_chars = Counter()
    for doc in docs:
        source_chars[doc.source] += len(doc.text)
    rate_scale = source_chars.total() / sum(map(math.sqrt, source_chars.values()))
    expected = sorted(
        (hash_to_uniform(doc, struct.pack("<q", copy)), doc.doc_id, copy)
        for doc in docs
        for copy in range(
            quantile(
                rate_scale / math.sqrt(source_chars[doc.source]), hash_to_uniform(doc)
            )
        )
    )
    mixed_df = mixed_corpus(spark, small_tables)
    assert mixed_df.select("shuffle_key", "doc_id", "copy").collect() == expected


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (m, p)
        for m in (0.01, 1.0, 7.5, 90.0, 5000.0)
        for p in (1e-6, 0.3, 0.5, 0.999999)
    ]
    df = table(spark, [*cases, (0.0, 0.99)], "mean double, p double")
    actual = [
        row[0] for row in df.select(poisson_quantile(col("mean"), col("p"))).collect()
    ]
    assert actual == [*(quantile(*case) for case in cases), 0]


def test_mix_matches_target_weights_and_is_globally_shuffled(either):
    docs_df = sources(either, big=3000, small=300, tiny=2, unlisted=98)
    rows = mix_sources(
        docs_df, {"big": 2, "small": 1, "tiny": 1, "absent": 9}, epochs=2
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"big": 3400, "small": 1700, "tiny": 1700}, rel=0.08
    )
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len({row.source for row in rows[:50]}) == 3
    counts = {row.doc_id: row.n_copies for row in rows}
    copies = [
        (doc_id, copy)
        for doc_id, count in sorted(counts.items())
        for copy in range(count)
    ]
    assert sorted((row.doc_id, row["copy"]) for row in rows) == copies


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs_df = sources(spark, a=90, b=10)
    assert dict(
        compute_sampling_rates(docs_df).select("source", "target_weight").collect()
    ) == pytest.approx({"a": 0.75, "b": 0.25})
    rows = mix_sources(docs_df).collect()
    assert (
        rows
        == mix_sources(docs_df.repartition(5)).collect()
        != mix_sources(docs_df, seed=1).collect()
    )


def test_handles_edge_case_rows_and_rejects_negative_weights(spark):
    duplicate = (1, "x" * 300_000, None, None, None)
    rows = [
        duplicate,
        duplicate,
        (None, "x", None, None, 1),
        (2, None, None, None, 0),
        (3, "", "", "b", 0),
    ]
    mixed_rows = mix_sources(
        with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA), "Rate"),
        epochs=20,
    ).collect()
    assert_conflicting_columns_preserved(mixed_rows)
    assert {(row.doc_id, row.rate) for row in mixed_rows} == {
        (1, 20.0),
        (2, 20.0),
        (None, 20.0),
    }
    assert set(
        Counter(row["copy"] for row in mixed_rows if row.doc_id == 1).values()
    ) == {2}
    assert mix_sources(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"a": -1})


def test_partition_count_scales_with_size_without_changing_order(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "'web' AS source", "'ten chars.' AS text"
    )
    mixed_df = mix_sources(docs_df, partition_chars=1000)
    sizes = (
        mixed_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    assert len(sizes) == 20 and max(row["count"] for row in sizes) < 150
    assert mixed_df.collect() == mix_sources(docs_df).collect()

"""End-to-end tests for the five-stage corpus pipeline. The injected email address is fictional."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from consort.sources import scratch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = prose(999, 2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark_df = table(spark, [(0, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    clean_texts = [prose(n) for n in range(20)]
    injected_texts = [
        f"{prose(50)} a.b@example.com",
        f"{prose(51)} {BENCHMARK_ITEM}",
        clean_texts[3],
        junk(1),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, clean_texts + injected_texts)
    docs_df.write.parquet(f"{folder}/documents.parquet")
    scratch_dir = Path(urlparse(scratch.shared_folder(spark)).path)
    stages = dict(corpus_pipeline.STAGES)
    other_run_df = scratch.staged(docs_df, "near_dedup")
    existing_paths = set(scratch_dir.iterdir())
    original_staged = scratch.staged
    stage_outputs = []
    staged_counts = []

    def list_staged_labels() -> list[str]:
        labels = [
            path.name.rpartition("-")[0]
            for path in set(scratch_dir.iterdir()) - existing_paths
        ]
        return [label for label in labels if label in stages]

    def stage_and_record(df, label):
        staged_df = original_staged(df, label)
        assert staged_df.dtypes == docs_df.dtypes
        stage_outputs.append(sorted(staged_df.collect()))
        staged_counts.append(len(list_staged_labels()))
        return staged_df

    monkeypatch.setattr(scratch, "staged", stage_and_record)
    mixed_rows = corpus_pipeline.run(spark, folder).collect()

    assert staged_counts == [1, 2, 2, 2] and list_staged_labels() == ["pii_redaction"]
    assert other_run_df.count() == docs_df.count()
    ids = [[row.doc_id for row in rows] for rows in stage_outputs]
    assert ids == [list(range(size)) for size in (23, 22, 21, 21)]
    assert [row.text for row in stage_outputs[-1]] == [
        *clean_texts,
        f"{prose(50)} [EMAIL]",
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[-1])
    assert mixed_rows and {row[:5] for row in mixed_rows} <= set(stage_outputs[-1])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = [*EDGE_CASE_TEXTS, *[prose(1, 3000)] * 2, *map(prose, range(2, 8))]
    ids = [None, *range(6), 7, 7, *range(8, 14)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids), "kept", "contaminated", "spans"
    )
    result_df = stage(spark, docs_df, folder)
    rows = result_df.collect()
    assert_conflicting_columns_preserved(rows)
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    expected_counts = {
        "quality_rules": 8,
        "near_dedup": 12,
        "decontamination": 15,
        "pii_redaction": 15,
    }
    assert len(rows) == expected_counts.get(name, len(rows))
    assert stage(spark, documents(spark, []), folder).collect() == []

"""Tests for the quality rules and the quality classifier."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import avg, col, when

from consort.llm.crf import Crf
from consort.llm.quality_classifier import fit_quality_model, score_quality
from consort.llm.quality_rules import PRIOR_MODEL, apply_quality_rules, fit_line_model
from consort.llm.queries import quality_scores, quality_verdicts, read_table
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    run_in_duckdb,
    junk,
    prose,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_counts_match_reference_sql_and_verdicts_match_labels(spark, tables):
    verdicts_df = quality_verdicts(spark, tables).cache()
    expected = run_in_duckdb(
        "text_counts", documents=read_table(spark, tables, "documents")
    )
    assert_same_rows(verdicts_df.select(expected.column_names), expected)
    labelled_df = verdicts_df.where("NOT base_failed").join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_rules_filter_by_content_share_and_label_ambiguous_lines_from_context(spark):
    ambiguous_line = "see also"
    texts = [
        "\n".join([prose(1, 6), ambiguous_line, prose(2, 6), junk(4)]),
        "\n".join([prose(1, 1), junk(4), ambiguous_line, junk(8)]),
        *map(junk, range(4)),
    ]
    rows = apply_quality_rules(documents(spark, texts), PRIOR_MODEL).collect()
    assert [row.kept for row in rows] == [True] + [False] * 5
    assert not any(row.base_failed for row in rows)
    assert rows[0].line_is_content == [True] * 13 + [False] * 4
    assert rows[1].line_is_content == [True] + [False] * 9


def test_rules_handle_edge_cases(spark):
    at_repeat_limit = " ".join(["Aa bb cc dd ee"] * 2 + [prose(1, 1, 40)])
    over_repeat_limit = at_repeat_limit.rpartition(" ")[0]
    boundary_texts = [
        prose(1, 1, 9),
        prose(1, 1, 10),
        over_repeat_limit,
        at_repeat_limit,
    ]
    texts = [*EDGE_CASE_TEXTS, *boundary_texts, at_repeat_limit, prose(2, 12_000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "kept"
    )
    rows = apply_quality_rules(docs_df).collect()
    assert_conflicting_columns_preserved(rows)
    counts = [
        (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        for r in rows
    ]
    assert counts == [brute_force.text_counts(text) for text in texts]
    assert [row.kept for row in rows] == [False] * 8 + [True, False, True, True, True]
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_classifier_is_accurate_on_held_out_rows_without_label_leakage(
    spark, tables, tmp_path
):
    scores_df = quality_scores(spark, tables).cache()
    labels_df = read_table(spark, tables, "labels")
    labelled_df = scores_df.join(labels_df, "doc_id")
    held_out = labelled_df.where("held_out").collect()
    assert (
        sum(row.predicted == row.quality for row in held_out)
        >= 0.97 * len(held_out)
        > 50
    )

    flipped_label = when(col("held_out"), 1 - col("quality")).otherwise(col("quality"))
    labelled_df.select("doc_id", flipped_label.alias("quality")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = (
        read_table(spark, tables, "documents").select("doc_id", "text").repartition(3)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(quality_scores(spark, str(tmp_path)), scores_df)


def test_classifier_learns_word_features_and_weights_lines_by_length(spark):
    texts = [
        prose(n).replace(" the ", " buy " if n % 2 else " see ") for n in range(240)
    ]
    labels_df = table(spark, [(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)
    docs_df = documents(spark, texts)
    rows = score_quality(docs_df, fit_quality_model(docs_df, labels_df)).collect()[200:]
    assert sum((row.score > 0.5) == (row.doc_id % 2 == 0) for row in rows) >= 38
    lengths = [len(line.replace(" ", "")) for line in rows[0].text.split("\n")]
    weighted_mean = sum(
        length * score for length, score in zip(lengths, rows[0].line_scores)
    ) / sum(lengths)
    assert abs(rows[0].score - weighted_mean) < 1e-12


def test_classifier_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), junk(1), prose(2, 12_000)]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(8), 7, 9, None]), "score", "quality"
    )
    labels = [
        (0, 1),
        (7, 1),
        (7, 1),
        (9, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (None, 1),
        (99, 0),
        (5, 7),
    ]
    rows = score_quality(
        docs_df, fit_quality_model(docs_df, table(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.score for row in rows[:3]] == [0.5] * 3
    assert 1 >= rows[7].score == rows[8].score > 0.5 > rows[9].score >= 0

    untrained_model = fit_quality_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    scored_df = score_quality(documents(spark, [None, "word"]), untrained_model)
    assert [row.score for row in scored_df.collect()] == [0, 0.5]
    assert score_quality(documents(spark, []), untrained_model).collect() == []


def short_sample_documents(docs_df):
    """Return line features by document ID for documents short enough to enumerate all labellings."""
    lines_by_doc = {
        row.doc_id: brute_force.line_features(row.text) for row in docs_df.collect()
    }
    short_docs = {
        doc_id: lines for doc_id, lines in lines_by_doc.items() if 0 < len(lines) <= 8
    }
    assert len(short_docs) > 80
    return short_docs


def test_verdicts_match_brute_force_decoding(spark, small_tables):
    docs_df = read_table(spark, small_tables, "documents")
    model = fit_line_model(docs_df)
    texts = dict(docs_df.select("doc_id", "text").collect())
    rows_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, small_tables).collect()
    }
    for doc_id, lines in short_sample_documents(docs_df).items():
        feature_matrix = [
            [value for name, value in features.items() if name != "repetition"]
            for _, features in lines
        ]
        scores = brute_force.score_labellings(
            feature_matrix @ model.weights, model.transitions
        )
        lengths = [len("".join(words)) for words, _ in lines]
        content_share = np.average(max(scores, key=scores.get), weights=lengths)
        n_words, *_, n_repeat_words = brute_force.text_counts(texts[doc_id])
        assert rows_by_id[doc_id].content_share == pytest.approx(content_share)
        assert rows_by_id[doc_id].kept == (
            content_share >= 0.5 and n_words >= 10 and 5 * n_repeat_words <= n_words
        )


def test_tied_lines_are_labelled_as_content(spark):
    zero_weight_crf = Crf(np.zeros_like(PRIOR_MODEL.weights), np.zeros((2, 2)))
    [row] = apply_quality_rules(documents(spark, [junk(0)]), zero_weight_crf).collect()
    assert row.line_is_content == [True] * 4 and row.kept


def test_scores_match_brute_force_marginals(spark, small_tables):
    docs_df, labels_df = (
        read_table(spark, small_tables, name) for name in ("documents", "labels")
    )
    rows_by_id = {
        row.doc_id: row for row in quality_scores(spark, small_tables).collect()
    }
    held_out_ids = [doc_id for doc_id, row in rows_by_id.items() if row.held_out]
    crf = fit_quality_model(
        docs_df, labels_df.where(~col("doc_id").isin(held_out_ids))
    ).crf
    for doc_id, lines in short_sample_documents(docs_df).items():
        dense_features = (
            np.pad([list(features.values()) for _, features in lines], [(1, 1), (0, 0)])
            * 3
        )
        dense_weights, word_weights = np.split(
            crf.weights, [3 * dense_features.shape[1]]
        )
        emissions = (
            np.hstack([dense_features[1:-1], dense_features[:-2], dense_features[2:]])
            @ dense_weights
        )
        for i, (words, _) in enumerate(lines):
            buckets = [
                xxhash.xxh64_intdigest(word) % word_weights.size for word in words
            ]
            emissions[i] += word_weights[buckets].sum() / len(words) ** 0.5
        labelling_scores = brute_force.score_labellings(emissions, crf.transitions)
        relative_probs = np.exp(
            np.array([*labelling_scores.values()]) - max(labelling_scores.values())
        )
        marginals = np.average([*labelling_scores], axis=0, weights=relative_probs)
        lengths = [len("".join(words)) for words, _ in lines]
        assert rows_by_id[doc_id].score == pytest.approx(
            np.average(marginals, weights=lengths)
        )

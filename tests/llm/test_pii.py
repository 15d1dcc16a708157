"""Tests for PII detection and redaction. All names, numbers, addresses and keys are fictional."""

from __future__ import annotations

import hashlib
import random
from itertools import product

import numpy as np
import pytest

from consort.llm.pii import find_pii, fit_pii_model, redact_pii
from consort.llm.pii_labelers import DETECTORS
from consort.llm.queries import personal_data_spans, read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.sessions import get_physical_plan

REDACTIONS = {
    "É𝔘 write to ann.lee@mail.example.com.": "É𝔘 write to [EMAIL].",
    "ann [at] example [dot] org or 10.0.0.255": "[EMAIL] or [IP]",
    "pay 4111 1111 1111 1111, call +44 20 7946 0958": "pay [CARD], call [PHONE]",
    "two 4111111111111111 5500000000000004 cards": "two [CARD] [CARD] cards",
    "tel: 030 1234567 or (202) 555-0143": "tel: [PHONE] or [PHONE]",
    "Dear Mary Smith, your SSN is 123-45-6789": "Dear [NAME], your SSN is [NATIONAL_ID]",
    "Dr. Zorba Quill lives at 12 Elm Tree Road": "Dr. [NAME] lives at [ADDRESS]",
    "born 1980-02-29, IBAN DE89 3704 0044 0532 0130 00": "born [BIRTH_DATE], IBAN [IBAN]",
    'token = "0a4111111111111111b2c3d4e5f6" on 2001:db8::1': 'token = "[SECRET]" on [IP]',
}
NON_PII_TEXTS = [
    "order 4111111111111112 of 2024-02-29 at 10:30:59",
    "version 1.2.3.400, commit 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567",
    "Under the General Public License in New York and Lower Saxony",
    "a population of 1234567890, up +1 2",
    prose(1),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(documents(spark, [*REDACTIONS, *NON_PII_TEXTS] * 20))


def test_redacts_pii_and_preserves_other_text(spark, model):
    texts = [*REDACTIONS, *NON_PII_TEXTS] * 2
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "spans"
    )
    rows = redact_pii(docs_df, model).collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.text for row in rows] == [*REDACTIONS.values(), *NON_PII_TEXTS] * 2


def test_base_spans_match_brute_force(spark, model):
    rng = random.Random(5)
    fragments = [
        *"@.+- (é𝔘_a1",
        "b.c",
        "25",
        "256",
        "1.2.3.4",
        "4111111111111111",
        "+1 202",
        "x@y.z",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(600)]
    for row in find_pii(documents(spark, texts), model).collect():
        base_spans = [span for span in row.spans if span.is_base]
        assert [span[:3] for span in base_spans] == brute_force.base_spans(row.text)
        for span in row.spans:
            span_text = row.text.encode()[span.start_byte : span.end_byte].decode()
            assert span_text == row.text[span.start : span.end]


def test_handles_very_long_texts_and_empty_input(spark):
    untrained_model = fit_pii_model(documents(spark, []))
    texts = [
        "7" * 200_000,
        "a" * 200_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.c" * 10_000,
    ]
    rows = redact_pii(documents(spark, texts), untrained_model).collect()
    assert [row.text for row in rows] == [*texts[:2], "[EMAIL]", "é [EMAIL]" * 10_000]
    assert find_pii(documents(spark, []), untrained_model).collect() == []


def test_sample_documents_match_brute_force_without_python_udfs(spark, tables):
    result_df = personal_data_spans(spark, tables)
    texts = dict(
        read_table(spark, tables, "documents").select("doc_id", "text").collect()
    )
    for row in result_df.collect():
        spans = brute_force.base_spans(text := texts.pop(row.doc_id))
        expected_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, *_ in spans]
        assert row[1:5] == tuple(map(kinds.count, ["email", "ip", "card", "phone"]))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert not row.spans or any(map(str.isdigit, text))
    assert not texts and "Python" not in get_physical_plan(result_df)


def test_fitting_resolves_labeler_conflicts(spark):
    # The context indicates an IBAN but the checksum fails. An untrained model trusts the checksum.
    ambiguous_df = documents(spark, ["IBAN XX00 3704 0044 0532 0130 00"])
    assert (
        find_pii(ambiguous_df, fit_pii_model(documents(spark, []))).first().spans == []
    )

    # Here the other labelers consistently outvote the checksum, as happens when digits are masked.
    train_df = documents(spark, ["IBAN DE00 3704 0044 0532 0130 00"] * 200)
    [span] = find_pii(ambiguous_df, fit_pii_model(train_df)).first().spans
    assert span.kind == "iban"


def test_query_adds_only_names_accepted_by_classifier(spark, tmp_path):
    prefixes = {"Dear ": (1, 0), "we met ": (0, 0), "order ": (-1, 0), "name: ": (1, 1)}
    names = {"Mary Smith": 1, "Zorba Quill": 0, "Acme Bank": -1}
    cases = list(product(prefixes, names, [".", " left"]))
    docs_df = documents(spark, ["".join(case) for case in cases])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    weights = fit_pii_model(docs_df).weights[
        [detector.kind for detector in DETECTORS].index("name")
    ]

    expected = []
    for prefix, name, suffix in cases:
        (context_vote, is_assigned), dictionary_vote = prefixes[prefix], names[name]
        votes = [0, 0, dictionary_vote, context_vote]
        features = [1, *votes, not any(votes), 0, 0, is_assigned, suffix == "."]
        span = f"name:{len(prefix)}:{len(prefix + name)}"
        expected.append(span if np.dot(weights, features) > 0 else "")
    rows = sorted(personal_data_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == expected and 6 < expected.count("") < 18

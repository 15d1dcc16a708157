"""Detect and redact PII using weak supervision and native Spark expressions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The first
pass counts vote patterns across the corpus. From those counts, expectation-maximisation estimates
labeler reliabilities and trains a span classifier, which the second pass applies. Both passes
process text row by row, so no text is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    exp,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from consort.llm import pii_labelers as labelers
from consort.llm.columns import let, prefix_scan, text_or_empty, with_derived_columns
from consort.llm.label_model import LabelModel, fit_label_model, fit_span_classifier
from consort.llm.pii_labelers import DETECTORS, KINDS, LABELERS, PREREQUISITES, SHAPES

# Prior accuracy of each labeler when it does not abstain.
_PRIOR_RELIABILITY = {
    "format": 0.95,
    "boundary": 0.9,
    "gazetteer": 0.8,
    "context": 0.93,
}
_PRIOR = LabelModel(0.5, np.array([_PRIOR_RELIABILITY[name] for name in LABELERS]))


class PiiModel(NamedTuple):
    """Estimated labeler reliabilities and span classifier weights for each detector."""

    label_models: list[LabelModel]
    weights: list[list[float]]


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Fit the model to all candidate spans in ``text``, keeping the prior if there are none.

    Only the counts of distinct patterns are collected to the driver: at most 2,592 per detector.
    """
    candidates_df = docs.select(
        inline(let(text_or_empty("text"), _find_candidate_spans))
    )
    pattern_counts_df = candidates_df.groupBy(
        "detector", "votes", "shapes", "is_base"
    ).count()
    patterns = sorted(pattern_counts_df.collect())
    model = PiiModel([], [])
    for detector_id in range(len(DETECTORS)):
        detector_rows = [row for row in patterns if row.detector == detector_id]
        votes = np.array([row.votes for row in detector_rows], int).reshape(
            -1, len(LABELERS)
        )
        shapes = np.array([row.shapes for row in detector_rows], int).reshape(
            -1, len(SHAPES)
        )
        counts = np.array([row["count"] for row in detector_rows], float)
        is_base = np.array([row.is_base for row in detector_rows], bool)
        label_model = fit_label_model(votes, counts, is_base, _PRIOR)
        model.label_models.append(label_model)
        model.weights.append(
            fit_span_classifier(label_model, votes, shapes, counts, is_base).tolist()
        )
    return model


def find_pii(
    docs: DataFrame, model: PiiModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add or replace a ``spans`` column with the PII detected in each row's full ``text``.

    *Base* spans are always reported: e-mail addresses, IPv4 addresses with octets up to 255, card
    numbers of 12 to 19 digits that pass the Luhn check, and international phone numbers of 9 to
    15 digits. Any other candidate is included if its probability exceeds ``threshold`` and it is
    not nested in another span. Null and empty texts have no spans. Duplicate rows get identical
    results.

    Args:
        model: The model to apply. Defaults to one fitted to ``docs``.

    Returns:
        ``docs`` with spans sorted by ``start``, then by kind in ``KINDS`` order. Each span has
        ``kind``, ``is_base``, ``probability``, the zero-based code point offsets ``start`` and
        ``end`` (exclusive), and the equivalent UTF-8 offsets ``start_byte`` and ``end_byte``.
    """
    model = model or fit_pii_model(docs)
    spans = let(
        text_or_empty("text"), lambda text: _detect_spans(text, model, threshold)
    )
    return docs.withColumn("spans", spans)


def redact_pii(
    docs: DataFrame, model: PiiModel | None = None, threshold: float = 0.5
) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder for its kind, like ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Texts with no spans,
    including nulls, and all other columns are unchanged.
    """
    model = model or fit_pii_model(docs)

    def redact_text(spans: Column) -> dict[str, Column]:
        masked = let(
            text_or_empty("text").cast("binary"),
            lambda text_bytes: _mask_spans(text_bytes, spans),
        )
        return {"text": when(size(spans) > 0, masked).otherwise(col("text"))}

    spans = let(
        text_or_empty("text"), lambda text: _detect_spans(text, model, threshold)
    )
    return with_derived_columns(docs, spans, redact_text)


def _find_candidate_spans(text: Column) -> Column:
    """Return candidate spans from all detectors, with their offsets, votes and shape features."""

    def run_detectors(flags: Column) -> Column:
        def build_result(detector_id: int, pattern: str, values: Column) -> Column:
            found = struct(
                lit(detector_id).alias("detector"),
                values.alias("values"),
                split(text, pattern).alias("gaps"),
            )
            return when(size(values) > 0, found)

        def run_detector(detector_id: int, pattern: str) -> Column:
            values = regexp_extract_all(text, lit(pattern), 0)
            return let(values, lambda found: build_result(detector_id, pattern, found))

        results = [
            when(flags[d.needs], run_detector(i, d.pattern))
            for i, d in enumerate(DETECTORS)
        ]
        return array_compact(array(*results))

    def is_plausible(match: Column) -> Column:
        rule_result = labelers.apply_detector_rule(
            match,
            lambda detector: detector.is_plausible
            and detector.is_plausible(match["value"]),
        )
        return coalesce(rule_result, lit(True))

    prerequisite_flags = struct(
        *[check(text).alias(name) for name, check in PREREQUISITES.items()]
    )
    matches = flatten(
        transform(let(prerequisite_flags, run_detectors), _locate_matches)
    )
    return transform(F.filter(matches, is_plausible), _apply_labelers)


def _locate_matches(found: Column) -> Column:
    """Return one detector's matches with offsets computed from the gaps between them."""
    values, gaps = found["values"], found["gaps"]

    def make_offsets(chars: Column, octets: Column) -> Column:
        return struct(chars.alias("chars"), octets.alias("octets"))

    def compute_offset_delta(value: Column, i: Column) -> Column:
        gap = gaps[i]
        return make_offsets(
            length(gap) + length(value), octet_length(gap) + octet_length(value)
        )

    def add_offsets(left: Column, right: Column) -> Column:
        return make_offsets(
            left["chars"] + right["chars"], left["octets"] + right["octets"]
        )

    def build_match(end: Column, i: Column) -> Column:
        return struct(
            found["detector"].alias("detector"),
            values[i].alias("value"),
            F.right(gaps[i], lit(labelers.CONTEXT_CHARS)).alias("before"),
            F.left(gaps[i + 1], lit(labelers.CONTEXT_CHARS)).alias("after"),
            end.alias("end"),
        )

    return transform(
        prefix_scan(transform(values, compute_offset_delta), add_offsets), build_match
    )


def _apply_labelers(match: Column) -> Column:
    value, end = match["value"], match["end"]
    is_base = match["detector"].isin(
        [i for i, detector in enumerate(DETECTORS) if detector.is_base]
    )

    def build_candidate(votes: Column) -> Column:
        return struct(
            match["detector"].alias("detector"),
            (end["chars"] - length(value)).alias("start"),
            end["chars"].alias("end"),
            (end["octets"] - octet_length(value)).alias("start_byte"),
            end["octets"].alias("end_byte"),
            (is_base & (votes[LABELERS.index("format")] > 0)).alias("is_base"),
            votes.alias("votes"),
            labelers.shapes(match).alias("shapes"),
        )

    return let(labelers.votes(match), build_candidate)


def _detect_spans(text: Column, model: PiiModel, threshold: float) -> Column:
    weights = from_json(lit(json.dumps(model.weights)), "array<array<double>>")
    kinds = lit([detector.kind for detector in DETECTORS])

    def score_candidate(candidate: Column) -> Column:
        features = concat(
            array(lit(1)),
            candidate["votes"],
            array(forall(candidate["votes"], lambda vote: vote == 0).cast("int")),
            candidate["shapes"],
        )
        terms = zip_with(weights[candidate["detector"]], features, lambda w, x: w * x)
        log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        passthrough_fields = ["start", "end", "start_byte", "end_byte", "is_base"]
        return struct(
            kinds[candidate["detector"]].alias("kind"),
            *[candidate[name].alias(name) for name in passthrough_fields],
            (1 / (1 + exp(-log_odds))).alias("probability"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return span["is_base"] | (span["end"] > coalesce(prev_max_end, lit(0)))

        return let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, get(max_ends, i - 1))
            ),
        )

    scored = transform(_find_candidate_spans(text), score_candidate)
    accepted = F.filter(
        scored, lambda span: span["is_base"] | (span["probability"] > threshold)
    )
    sorted_spans = _sort_spans(
        accepted, lambda span: [span["start"], -span["end"], ~span["is_base"]]
    )
    return _sort_spans(
        let(sorted_spans, drop_nested_spans),
        lambda span: [span["start"], array_position(lit(KINDS), span["kind"])],
    )


def _sort_spans(spans: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        spans, lambda span: struct(struct(*key_func(span)), span.alias("span"))
    )
    return sort_array(keyed)["span"]


def _mask_spans(text_bytes: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing by byte because code point indexing is O(n)."""

    def slice_text(start: Column, end: Column) -> Column:
        return substring(text_bytes, start + 1, end - start).cast("string")

    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_max_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            prefix = slice_text(prev_max_end, span["start_byte"])
            return when(span["start_byte"] >= prev_max_end, concat(prefix, placeholder))

        suffix = slice_text(array_max(max_ends), octet_length(text_bytes))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return let(prefix_scan(spans["end_byte"], greatest), build_masked_text)

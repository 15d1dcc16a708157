"""Quality rules: keep the documents that consist mostly of content lines.

Heuristics assign weak labels only to lines that are clearly prose or clearly boilerplate. A
conditional random field (CRF) learns corpus-specific feature and transition weights from those
lines. Viterbi decoding then labels every line, using neighbouring lines to resolve ambiguous ones.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from consort.llm.batches import apply_kernel, with_kernel_columns
from consort.llm.columns import text_or_empty
from consort.llm.crf import (
    UNKNOWN,
    Chains,
    Crf,
    Features,
    fit_crf,
    stack_features,
    viterbi,
)
from consort.llm.fitting import SampleBound, bounded_sample
from consort.llm.lines import Lines, iter_line_chunks

# Maps a feature to (min_words, threshold). A line with at least min_words words is boilerplate
# if the feature exceeds the threshold.
_BOILERPLATE_RULES = {
    "symbols": (2, 0.2),
    "digits": (6, 0.5),
    "shouting": (4, 0.3),
    "exclamations": (4, 0.5),
    "separators": (4, 0.3),
    "notice_words": (2, 0.2),
    "stutter": (6, 0.4),
}

# Prior log odds of content per feature. They determine cases the sample does not cover.
_PRIOR_WEIGHTS = {
    "bias": -0.5,
    "length": 4.0,
    "word_length": 0.0,
    "symbols": -20.0,
    "digits": -5.0,
    "shouting": -10.0,
    "exclamations": -4.0,
    "separators": -10.0,
    "title_case": -1.5,
    "function_words": 1.0,
    "notice_words": -15.0,
    "stutter": -10.0,
    "duplicate": -1.0,
    "starts_sentence": 0.5,
    "ends_sentence": 1.5,
}
PRIOR_MODEL = Crf(
    np.array(list(_PRIOR_WEIGHTS.values())), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, line_is_content array<boolean>
"""


class QualityThresholds(NamedTuple):
    """Thresholds a document must meet to be kept. All bounds are inclusive."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame, sample: SampleBound = SampleBound(rows=2000)
) -> Crf:
    """Fit the CRF on weakly labelled lines from a bounded sample of ``text``."""
    train = bounded_sample(
        docs.select(text_or_empty("text").alias("text")), "text", sample
    )
    chunks = iter_line_chunks(train["text"])
    features, labels, counts = zip(
        *[(_extract_line_features(c), _infer_weak_labels(c), c.counts) for c in chunks]
    )
    chains = Chains(np.concatenate(counts))
    return fit_crf(
        stack_features(features),
        np.concatenate(labels),
        chains,
        PRIOR_MODEL,
        penalty=2.0,
    )


def apply_quality_rules(
    docs: DataFrame,
    model: Crf | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate the quality rules on each full ``text``, in one pass without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. A null or empty text has no words
    and fails. Ties between label sequences go to the one with content on the last line where they
    differ. Duplicate rows get identical results.

    Args:
        model: Line-level CRF. Fitted on ``docs`` by default.

    Returns:
        The input rows with these columns, which replace any of the same name:

        - ``n_words``: word count.
        - ``word_chars``: number of code points in words.
        - ``n_symbols``: number of those code points that are in ``#*$%&|<>``.
        - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: number of words in 5-grams that occur more than once.
        - ``base_failed``: true if there are too few words or too many repeated words.
        - ``line_is_content``: the label of each non-blank line.
        - ``content_share``: fraction of ``word_chars`` in content lines; 0 if there are no words.
        - ``kept``: true if not ``base_failed`` and ``content_share`` meets its threshold.
    """
    kernel = partial(_evaluate_quality, model or fit_line_model(docs), limits)
    return with_kernel_columns(docs, "text", kernel, _RESULT_SCHEMA)


def drop_low_quality(
    docs: DataFrame,
    model: Crf | None = None,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their columns unchanged."""
    kernel = partial(_evaluate_quality, model or fit_line_model(docs), limits)
    return docs.where(apply_kernel("text", kernel, _RESULT_SCHEMA)["kept"])


def _evaluate_quality(model: Crf, limits: QualityThresholds, texts: pa.Array) -> dict:
    lines = Lines(texts)
    is_content = viterbi(
        _extract_line_features(lines).scores(model.weights),
        model.transitions,
        lines.chains,
    )
    content_share = lines.weighted_mean(is_content, default=0.0)
    n_words = lines.words.counts
    n_repeated = lines.per_text(lines.repeated_words)
    failed = (n_words < limits.min_words) | (
        100 * n_repeated > limits.max_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": lines.per_text(lines.chars),
        "n_symbols": lines.per_text(lines.total("markup")),
        "n_dup_lines": lines.per_text(lines.is_duplicate),
        "n_repeat_words": n_repeated,
        "base_failed": failed,
        "kept": ~failed & (content_share >= limits.min_content_share),
        "content_share": content_share,
        "line_is_content": lines.as_lists(is_content),
    }


def _extract_line_features(lines: Lines) -> Features:
    return Features(np.column_stack([lines.features[name] for name in _PRIOR_WEIGHTS]))


def _infer_weak_labels(lines: Lines) -> np.ndarray:
    """Label each line 0 for clear boilerplate, 1 for clear prose and ``UNKNOWN`` otherwise."""
    features, n_words = lines.features, lines.sizes
    is_boilerplate = (
        (n_words >= 4) & (features["title_case"] > 0.9) & ~features["ends_sentence"]
    )
    for name, (min_words, threshold) in _BOILERPLATE_RULES.items():
        is_boilerplate |= (n_words >= min_words) & (features[name] > threshold)
    is_prose = (n_words >= 6) & features["ends_sentence"] | (n_words >= 20)
    return np.select([is_boilerplate, is_prose], [0, 1], UNKNOWN)

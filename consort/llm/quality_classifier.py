"""Document quality classifier trained on labelled documents.

A linear-chain conditional random field (CRF) labels each line good or bad from its shape features,
its words and the shape features of adjacent lines. During training, each line inherits its
document's label. A document's score is the expected fraction of its characters in good lines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from consort.llm.batches import with_kernel_columns
from consort.llm.columns import text_or_empty
from consort.llm.crf import (
    Chains,
    Crf,
    Features,
    fit_crf,
    forward_backward,
    stack_features,
)
from consort.llm.fitting import SampleBound, bounded_sample
from consort.llm.lines import Lines, iter_line_chunks

_WORD_BUCKETS = 1 << 14

# All weights share one regularisation penalty, so scaling up the few shape features favours them
# over the word features.
_SHAPE_SCALE = 3.0


class QualityModel(NamedTuple):
    """A fitted CRF and the fallback score for texts with no words."""

    crf: Crf
    empty_score: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleBound = SampleBound(),
    penalty: float = 0.5,
) -> QualityModel:
    """Fit the model on a bounded sample of the labelled documents.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Multiple
    labels for a document are resolved by majority vote, and ties are dropped. With no labels,
    every text containing a word scores 0.5. Texts with no words score the smoothed positive rate
    of such texts in the sample, or 0 if the sample has none.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        labels: DataFrame with ``doc_id`` and ``quality``, where 1 means good.
    """
    quality = col("quality").cast("double")
    votes = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("share"))
    )
    majority = votes.where("share != 0.5").select(
        "doc_id", (col("share") > 0.5).alias("good")
    )
    labelled = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        majority, "doc_id"
    )
    train = bounded_sample(labelled, "doc_id", sample)

    parts, counts = zip(
        *[
            (_extract_line_features(c), c.counts)
            for c in iter_line_chunks(train["text"])
        ]
    )
    features = stack_features(parts)
    counts = np.concatenate(counts)
    doc_labels = train["good"].to_numpy().astype(int)
    prior = Crf(np.zeros(features.dense.shape[1] + _WORD_BUCKETS), np.zeros((2, 2)))
    crf = fit_crf(
        features, np.repeat(doc_labels, counts), Chains(counts), prior, penalty
    )
    empty_doc_labels = doc_labels[counts == 0]
    return QualityModel(crf, empty_doc_labels.sum() / (empty_doc_labels.size + 1))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each document using only its full ``text``, in one pass without a shuffle.

    Null text is treated as empty, and duplicate rows get identical results.

    Returns:
        The input rows with ``score``, from 0 to 1, and ``line_scores``, the probability that each
        non-blank line is good. Existing columns with these names are replaced.
    """

    def score_batch(texts: pa.Array) -> dict:
        lines = Lines(texts)
        scores = _extract_line_features(lines).scores(model.crf.weights)
        marginals = forward_backward(
            scores, model.crf.transitions, lines.chains
        ).marginals
        return {
            "score": np.clip(lines.weighted_mean(marginals, model.empty_score), 0, 1),
            "line_scores": lines.as_lists(marginals),
        }

    return with_kernel_columns(
        docs, "text", score_batch, "score double, line_scores array<double>"
    )


def _extract_line_features(lines: Lines) -> Features:
    """Build each line's hashed word features and the shape features of it and its neighbours.

    Missing neighbours are zero-padded.
    """
    current = _SHAPE_SCALE * np.column_stack(list(lines.features.values()))
    previous = np.zeros_like(current)
    following = np.zeros_like(current)
    successors = lines.chains.followers
    previous[successors], following[successors - 1] = (
        current[successors - 1],
        current[successors],
    )
    return Features(
        dense=np.hstack([current, previous, following]),
        rows=np.repeat(np.arange(lines.sizes.size), lines.sizes),
        columns=(lines.words.hashes % _WORD_BUCKETS).astype(np.intp),
        values=np.repeat(lines.sizes**-0.5, lines.sizes),
        sparse_width=_WORD_BUCKETS,
    )

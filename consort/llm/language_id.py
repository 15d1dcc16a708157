"""Language identification using character-level language models, with calibrated rejection.

A text's nearest language is the one whose model gives it the lowest cross-entropy. A holdout set of
labelled texts calibrates two things: the softmax temperature that converts model scores into
probabilities, and the range of cross-entropies expected for the correct language. A text whose
cross-entropy exceeds that of nearly all holdout texts is rejected as a likely unknown language.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from consort.llm.batches import chunks, with_kernel_columns
from consort.llm.characters import NormalizedCharacters
from consort.llm.columns import text_or_empty, uniform
from consort.llm.fitting import SampleBound, bounded_sample
from consort.llm.kneser_ney import (
    CharacterModels,
    compute_cross_entropies,
    fit_character_models,
)

UNDETERMINED = "und"

_MAX_HOLDOUT_FRACTION = 0.2
_TEMPERATURES = 2 ** np.arange(0, 10, 0.25)

# Above roughly this many characters, cross-entropy varies more with topic than with sampling noise.
_VARIANCE_SATURATION_LENGTH = 200


class Calibration(NamedTuple):
    """Calibration parameters estimated on the holdout set.

    Attributes:
        temperature: Softmax temperature that divides a text's total bits under each model.
        usual: Median cross-entropy of each language on its own texts, or NaN if it has none.
        excesses: Each text's normalised excess over that median, in ascending order.
    """

    temperature: float
    usual: np.ndarray
    excesses: np.ndarray


class LanguageIdentifier(NamedTuple):
    """Fitted models with their calibration."""

    models: CharacterModels
    calibration: Calibration


def fit_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    calibration: SampleBound = SampleBound(rows=2000, text_bytes=8 << 20),
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    Only letters, marks and word boundaries are used, ignoring case. A language with no letters or
    marks is skipped, and an empty DataFrame produces an identifier with no languages.

    Args:
        order: Maximum n-gram length in characters.
        max_grams: Maximum number of n-grams across all models, each taking at most 32 bytes.
        calibration: Size limit for the holdout set, which is excluded from training and drawn from
            at most a fifth of the texts.
    """
    if order < 1 or max_grams < 1:
        raise ValueError("order and max_grams must be positive")
    labelled = docs.where(col("lang").isNotNull())
    labelled = labelled.select(
        *[text_or_empty(name).alias(name) for name in ("lang", "text")]
    )
    eligible = labelled.where(
        uniform("text", lit("calibration")) < _MAX_HOLDOUT_FRACTION
    )
    sample = bounded_sample(eligible, "text", calibration).to_pandas()
    # Keep one sampled text per language in the training set so that every language gets a model.
    holdout = sample[~sample["text"].isin(sample.drop_duplicates("lang")["text"])]
    holdout = pa.Table.from_pandas(
        holdout, pa.schema({"lang": pa.string(), "text": pa.string()})
    )

    holdout_hashes = docs.sparkSession.createDataFrame(holdout).select(xxhash64("text"))
    train_docs = labelled.where(
        ~xxhash64("text").isin(holdout_hashes.toArrow()[0].to_pylist())
    )
    models = fit_character_models(train_docs, order, max_grams)
    return LanguageIdentifier(models, _calibrate(models, holdout))


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, reject_rate: float = 0.01
) -> DataFrame:
    """Identify the language of each row using only its full ``text``.

    A text that is null or has no letters gets ``und`` with a score of 0, as does every text if the
    identifier has no languages. Ties are broken alphabetically by language.

    Args:
        reject_rate: Allowed false rejection rate for texts in a trained language. Rejection only
            applies if the holdout set has more than ``1 / reject_rate`` texts, and never applies
            to a language with no holdout texts.

    Returns:
        The input rows with these columns added or replaced: ``nearest_language``; ``score``, its
        probability among the trained languages; its ``cross_entropy`` in bits per character, or
        null; ``typicality``, the fraction of holdout texts that fit their language no better; and
        ``language``, which is the nearest language, or ``und`` if ``typicality`` is at most
        ``reject_rate``.
    """
    order, languages, tables = identifier.models
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
    kernel = partial(
        _identify_batch,
        broadcast_tables,
        order,
        languages,
        identifier.calibration,
        reject_rate,
    )
    fields = """language string, nearest_language string, score double, cross_entropy double,
        typicality double"""
    return with_kernel_columns(docs, "text", kernel, fields)


def _identify_batch(
    tables: Broadcast,
    order: int,
    languages: list[str],
    calibration: Calibration,
    reject_rate: float,
    texts: pa.Array,
) -> dict:
    characters = NormalizedCharacters(texts, order)
    text_ids = np.arange(len(texts))
    is_scorable = characters.has_letter & bool(languages)
    entropies = compute_cross_entropies(tables.value or [[]], characters)
    best = entropies.argmin(axis=0)
    score = _compute_posteriors(entropies * characters.counts, calibration.temperature)[
        best, text_ids
    ]

    medians = np.append(calibration.usual, np.nan)[best]
    excess = np.nan_to_num(
        _normalized_excess_entropy(
            entropies[best, text_ids], medians, characters.counts
        ),
        nan=-np.inf,
    )
    holdout_rank = np.searchsorted(calibration.excesses, excess)
    typicality = 1 - holdout_rank / (calibration.excesses.size + 1)
    nearest = np.array([*languages, UNDETERMINED], object)[
        np.where(is_scorable, best, -1)
    ]
    return {
        "language": np.where(typicality > reject_rate, nearest, UNDETERMINED),
        "nearest_language": nearest,
        "score": score * is_scorable,
        "cross_entropy": pa.array(entropies[best, text_ids], mask=~is_scorable),
        "typicality": typicality * is_scorable,
    }


def _calibrate(models: CharacterModels, holdout: pa.Table) -> Calibration:
    medians = np.full(len(models.languages), np.nan)
    if not holdout or not models.languages:
        return Calibration(1.0, medians, np.empty(0))
    texts = holdout["text"].combine_chunks()
    batches = [
        NormalizedCharacters(texts[chunk], models.order) for chunk in chunks(texts)
    ]
    language_ids = {
        language: language_id for language_id, language in enumerate(models.languages)
    }
    labels = np.array(
        [language_ids.get(language, -1) for language in holdout["lang"].to_pylist()]
    )
    is_valid = np.concatenate([batch.has_letter for batch in batches]) & (labels >= 0)
    entropies = np.hstack(
        [compute_cross_entropies(models.tables, batch) for batch in batches]
    )[:, is_valid]
    lengths, labels = (
        np.concatenate([batch.counts for batch in batches])[is_valid],
        labels[is_valid],
    )

    # Unlike log loss, squared error is not dominated by a few mislabelled texts.
    def squared_error(temperature: float) -> float:
        one_hot = np.arange(len(entropies))[:, None] == labels
        return np.square(
            _compute_posteriors(entropies * lengths, temperature) - one_hot
        ).sum()

    # Exclude likely mislabelled texts, which say nothing about their language's cross-entropy.
    matches_label = entropies.argmin(axis=0) == labels
    min_entropies = entropies.min(axis=0)
    for language_id in np.unique(labels[matches_label]):
        medians[language_id] = np.median(
            min_entropies[matches_label & (labels == language_id)]
        )
    excesses = np.sort(
        _normalized_excess_entropy(min_entropies, medians[labels], lengths)[
            matches_label
        ]
    )
    return Calibration(float(min(_TEMPERATURES, key=squared_error)), medians, excesses)


def _compute_posteriors(bits: np.ndarray, temperature: float) -> np.ndarray:
    odds = np.exp2((bits.min(axis=0) - bits) / temperature)
    return odds / odds.sum(axis=0)


def _normalized_excess_entropy(
    entropies: np.ndarray, medians: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return cross-entropy above the median, scaled by the expected spread at each text length."""
    return (entropies - medians) / np.sqrt(
        1 / np.maximum(lengths, 1) + 1 / _VARIANCE_SATURATION_LENGTH
    )

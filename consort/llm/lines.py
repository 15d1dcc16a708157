"""Vectorized line-level text features for the quality rules and the quality classifier."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from consort.llm.batches import chunks
from consort.llm.crf import Chains
from consort.llm.words import KarpRabin, Words, as_strings, splitmix64, utf8_bytes

REPEAT_WINDOW = 5

# Characters that are rare in prose and common in markup, tables and spam.
_MARKUP_SYMBOLS = "#*$%&|<>"
_SENTENCE_TERMINATORS = '.!?…。！？।؟"”»'

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by this are from at or not have
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de et un une du en est que qui dans pour pas sur au par avec
    el los las y del se por con no para al lo su es
""".split()

# Words typical of legal notices, consent banners and account menus.
_NOTICE_WORDS = """
    advertisement cookie cookies copyright © javascript login newsletter privacy policy reserved
    rights sitemap sponsored subscribe terms unsubscribe
""".split()

_LOWER, _UPPER, _DIGIT, _EXCLAMATION, _PUNCTUATION, _MARKUP, _SYMBOL = _CLASSES = range(
    7
)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character in _MARKUP_SYMBOLS:
        return _MARKUP
    if character in "!?":
        return _EXCLAMATION
    if category == "Lu":
        return _UPPER
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT, "P": _PUNCTUATION}.get(
        category[0], _SYMBOL
    )


def _extract_word_features(vocabulary: pa.LargeStringArray) -> dict[str, np.ndarray]:
    """Compute character counts and boolean flags for each word in the vocabulary."""
    code_points = np.frombuffer(
        utf8_bytes(vocabulary)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(vocabulary).to_numpy()
    ends = np.cumsum(lengths)
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(cp)) for cp in distinct_code_points
    ]
    classes = class_lookup[code_points]
    flat_indices = classes * lengths.size + np.repeat(np.arange(lengths.size), lengths)
    counts = np.bincount(flat_indices, minlength=len(_CLASSES) * lengths.size).reshape(
        len(_CLASSES), -1
    )

    normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), ".,;:!?()\"'")

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(normalized, pa.array(word_list, normalized.type)).to_numpy(
            zero_copy_only=False
        )

    return {
        "chars": lengths,
        "capitals": counts[_UPPER],
        "digits": counts[_DIGIT],
        "markup": counts[_MARKUP],
        "symbols": counts[_MARKUP] + counts[_SYMBOL],
        "exclaims": counts[_EXCLAMATION] > 0,
        "is_separator": counts[[_LOWER, _UPPER, _DIGIT]].sum(axis=0) == 0,
        "is_capitalised": classes[ends - lengths] == _UPPER,
        "ends_sentence": np.isin(
            code_points[ends - 1], [ord(char) for char in _SENTENCE_TERMINATORS]
        ),
        "is_function_word": is_in(_FUNCTION_WORDS),
        "is_notice_word": is_in(_NOTICE_WORDS),
    }


class Lines:
    """The non-blank lines in a batch of texts, indexed consecutively across the batch.

    Attributes:
        words: The tokenized texts.
        sizes: The number of words in each line.
        owners: The index of the text that each line belongs to.
        counts: The number of lines in each text.
        chains: The lines grouped into one CRF chain per text.
        chars: The number of code points in each line, excluding whitespace.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = Words(texts)
        self._traits = _extract_word_features(self.words.vocabulary)
        self._ends = np.flatnonzero(self.words.data == ord("\n")) + 1
        word_counts = np.diff(np.searchsorted(self.words.starts, self._ends), prepend=0)
        self._has_word = word_counts > 0
        self.sizes = word_counts[self._has_word]
        self._first_words = np.cumsum(self.sizes) - self.sizes
        self.owners = self.words.owners[self._first_words]
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.chains = Chains(self.counts)
        self.chars = self.total("chars")

    def total(self, feature_name: str) -> np.ndarray:
        """Sum a word-level feature over each line."""
        return self._per_line(self._traits[feature_name][self.words.ids])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum line-level integer values over each text."""
        return np.bincount(self.owners, values, self.counts.size).astype(np.int64)

    def weighted_mean(self, values: np.ndarray, default: float) -> np.ndarray:
        """Return each text's length-weighted mean of line values, or ``default`` if it is blank."""
        char_counts = self.per_text(self.chars)
        weighted_sums = np.bincount(self.owners, values * self.chars, char_counts.size)
        return np.where(
            char_counts > 0, weighted_sums / np.maximum(char_counts, 1), default
        )

    def as_lists(self, values: np.ndarray) -> pa.ListArray:
        """Group line-level values into one list per text."""
        return pa.ListArray.from_arrays(
            np.concatenate([[0], np.cumsum(self.counts)]), values
        )

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text, including whitespace."""
        encoded = as_strings(self.words.data, self._ends).dictionary_encode()
        line_ids = encoded.indices.to_numpy()[self._has_word]
        return pd.Index(self.owners * self._ends.size + line_ids).duplicated()

    @cached_property
    def repeated_words(self) -> np.ndarray:
        """The number of words per line covered by an n-gram that repeats within the same text."""
        words = self.words
        starts = words.window_starts(REPEAT_WINDOW)
        token_hashes = splitmix64(words.owners * len(words.vocabulary) + words.ids)
        window_hashes = KarpRabin(token_hashes).windows(starts, REPEAT_WINDOW)
        repeat_starts = starts[pd.Index(window_hashes).duplicated(keep=False)]
        is_repeated = np.zeros(token_hashes.size, bool)
        for offset in range(REPEAT_WINDOW):
            is_repeated[repeat_starts + offset] = True
        return self._per_line(is_repeated)

    @cached_property
    def features(self) -> dict[str, np.ndarray]:
        """Line-level features, scaled from 0 to approximately 1."""
        word_ids = self.words.ids
        line_starts = self._first_words
        repeats_previous_word = np.diff(word_ids, prepend=-1) == 0
        repeats_previous_word[line_starts] = False
        capitalised_counts = self.total("is_capitalised")
        return {
            "bias": np.ones(self.sizes.size),
            "length": np.log1p(np.minimum(self.sizes, 150)) / 5,
            "word_length": np.minimum(self.chars / self.sizes, 20) / 10,
            "symbols": self.total("symbols") / self.chars,
            "digits": self.total("digits") / self.chars,
            "shouting": (self.total("capitals") - capitalised_counts) / self.chars,
            "exclamations": self.total("exclaims") / self.sizes,
            "separators": self.total("is_separator") / self.sizes,
            "title_case": capitalised_counts / self.sizes,
            "function_words": self.total("is_function_word") / self.sizes,
            "notice_words": self.total("is_notice_word") / self.sizes,
            "stutter": self._per_line(repeats_previous_word) / self.sizes,
            "repetition": self.repeated_words / self.sizes,
            "duplicate": self.is_duplicate,
            "starts_sentence": self._traits["is_capitalised"][word_ids[line_starts]],
            "ends_sentence": self._traits["ends_sentence"][
                word_ids[line_starts + self.sizes - 1]
            ],
        }

    def _per_line(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._first_words, dtype=np.int64)


def iter_line_chunks(texts: pa.ChunkedArray) -> Iterator[Lines]:
    """Yield a sample's lines in one or more chunks to limit the memory used by word arrays."""
    combined = texts.combine_chunks()
    return (Lines(combined[chunk]) for chunk in chunks(combined))

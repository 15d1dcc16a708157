"""Vectorised character operations on batches of texts stored as flat code point arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from consort.llm.words import as_strings, concat_ranges, splitmix64, utf8_bytes

SPACE = ord(" ")

# Maximum number of characters processed per chunk, regardless of text length.
_CHUNK_CHARS = 1 << 20


def to_code_points(strings: pa.Array) -> np.ndarray:
    """Return the code points of all strings, concatenated into one array."""
    data, _ = utf8_bytes(pa.concat_arrays([strings.cast(pa.large_string())]))
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def decode_code_points(ngrams: np.ndarray) -> pa.Array:
    """Decode each row of code points into a string."""
    data = np.frombuffer(ngrams.tobytes().decode("utf-32-le").encode(), np.uint8)
    byte_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], ngrams, side="right")
    return as_strings(data, np.cumsum(byte_lengths.sum(axis=1))).cast(pa.string())


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points, collision-free for n-grams with n <= 3."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for position in range(ngrams.shape[1]):
        hashes = (splitmix64(hashes) if position and position % 3 == 0 else hashes) ^ (
            ngrams[:, position].astype(np.uint64) << np.uint64(21 * (position % 3))
        )
    return splitmix64(hashes)


class NormalizedCharacters:
    """Texts reduced to lowercase letters and combining marks, with one space after every word.

    Attributes:
        counts: The number of characters in each text, including spaces.
        has_letter: Whether each text contains a letter.
    """

    def __init__(self, texts: pa.Array, order: int) -> None:
        empty, space = pa.array(["", " "], pa.large_string())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), empty, space
        )
        lengths = pc.utf8_length(terminated).to_numpy()
        starts = np.cumsum(lengths) - lengths
        raw_codes = to_code_points(terminated)
        folding_table, is_letter = _build_case_folding_table(raw_codes)
        self.has_letter = np.logical_or.reduceat(is_letter[raw_codes], starts)

        codes = folding_table[raw_codes]
        keep_mask = codes != SPACE
        keep_mask[1:] |= codes[:-1] != SPACE
        self.counts = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        self._ends = np.cumsum(self.counts)
        # Left-pad each text with spaces for its first n-grams, and right-pad the last text.
        pad_indices = np.repeat(self._ends - self.counts, order - 1)
        padded = np.insert(
            codes[keep_mask], np.append(pad_indices, [self._ends[-1]] * order), SPACE
        )
        self._grams = np.lib.stride_tricks.sliding_window_view(padded, order)

    def stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Iterate over the n-grams ending at each character, in chunks of bounded size.

        Yields:
            The chunk's distinct n-grams as rows of code points, each character's index into
            those n-grams, and each character's text index.
        """
        text_ids = np.arange(self.counts.size)
        pad_width = self._grams.shape[1] - 1
        for chunk_start in range(0, self._ends[-1], _CHUNK_CHARS):
            starts = np.clip(
                self._ends - self.counts, chunk_start, chunk_start + _CHUNK_CHARS
            )
            lengths = (
                np.clip(self._ends, chunk_start, chunk_start + _CHUNK_CHARS) - starts
            )
            offsets = concat_ranges(starts + text_ids * pad_width, lengths)
            hashes = hash_ngrams(self._grams[offsets[0] : offsets[-1] + 1])[
                offsets - offsets[0]
            ]
            ngram_ids, unique_hashes = pd.factorize(hashes, size_hint=1 << 16)
            ngram_offsets = np.empty(unique_hashes.size, np.intp)
            ngram_offsets[ngram_ids] = offsets
            yield self._grams[ngram_offsets], ngram_ids, np.repeat(text_ids, lengths)


def _build_case_folding_table(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup arrays giving each input code point's folded form and whether it is a letter."""
    present = np.zeros(code_points.max() + 1, bool)
    present[code_points] = True
    folding_table = np.full(present.size, SPACE, np.uint32)
    is_letter = np.zeros(present.size, bool)
    for code in np.flatnonzero(present).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            folding_table[code], is_letter[code] = (
                ord(chr(code).lower()[0]),
                category == "L",
            )
    return folding_table, is_letter

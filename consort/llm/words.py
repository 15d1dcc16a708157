"""Vectorized word splitting and hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_BASE = 0x9E3779B97F4A7C15


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def byte_class(byte_values: Iterable[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Build a vectorized predicate that tests whether each byte is in ``byte_values``."""
    table = np.isin(np.arange(256), list(byte_values)).tobytes()
    return lambda data: np.frombuffer(bytearray(data).translate(table), bool)


def utf8_bytes(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array. The array must not be sliced."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def as_strings(data: np.ndarray, ends: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from contiguous bytes and the end offset of each string."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(ends), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeStringArray:
    """Extract the substring of ``data`` between each start and end. Ranges may overlap."""
    buffer = data.tobytes()
    joined = b"".join(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return as_strings(np.frombuffer(joined, np.uint8), np.cumsum(ends - starts))


class Words:
    """The separator-delimited words of a batch of texts, indexed consecutively across texts.

    Attributes:
        data: The concatenated bytes of the texts, each terminated by a line feed.
        starts, ends: The byte offsets of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
        counts: The word count of each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_white_space,
    ) -> None:
        empty, line_feed = pa.array(["", "\n"], pa.large_string())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()), empty, line_feed
        )
        self.data, offsets = utf8_bytes(terminated)
        self._inside = ~is_separator(self.data)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(self.counts.size), self.counts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        words = as_strings(self.data[self._inside], np.cumsum(self.ends - self.starts))
        return words.dictionary_encode()

    @property
    def vocabulary(self) -> pa.LargeStringArray:
        """The distinct words."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The vocabulary index of each word."""
        return self._encoded.indices.to_numpy().astype(np.intp)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return space-terminated words, and their start offsets followed by the total length."""
        data = self.data.copy()
        keep_mask = self._inside.copy()
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), np.concatenate(
            [[0], np.cumsum(self.ends - self.starts + 1)]
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers bijectively to pseudorandom 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values += np.uint64(_HASH_BASE)
    shifted = np.empty_like(values)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= np.right_shift(values, shift, out=shifted)
        values *= np.uint64(factor)
    values ^= np.right_shift(values, 31, out=shifted)
    return values


class KarpRabin:
    """A polynomial rolling hash over 64-bit tokens that hashes any window in constant time."""

    def __init__(self, tokens: np.ndarray) -> None:
        powers = np.cumprod(np.full(tokens.size, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(tokens.size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(tokens * powers)]
        )

    def windows(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Hash the window of ``length`` tokens at each start index."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]

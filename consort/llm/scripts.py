"""Tokenisation for comparing texts in any script, including those without spaces between words."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from consort.llm.characters import SPACE, to_code_points
from consort.llm.words import Words, as_strings, byte_class, utf8_bytes

# Weight of a full word. Every per-character weight divides it evenly.
WORD_WEIGHT = 6

# Scripts written without spaces, as (first code point, last code point, weight per character).
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF, 2),  # Thai and Lao
    (0x1000, 0x109F, 2),  # Myanmar
    (0x1780, 0x17FF, 2),  # Khmer
    (0x3040, 0x30FF, 3),  # Hiragana and Katakana
    (0x3400, 0x9FFF, 6),  # Han
    (0xF900, 0xFAFF, 6),  # Han, compatibility forms
    (0xFF66, 0xFF9F, 3),  # Katakana, half width
    (0x20000, 0x3FFFF, 6),  # Han, rare
]

_is_ascii_separator = byte_class(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)


def tokenise(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters, marks and digits.

    In scripts written without spaces, each character is a separate token.
    """
    lowered = pc.replace_substring(
        pc.utf8_lower(texts.cast(pa.large_string())), "ß", "ss"
    )
    data, offsets = utf8_bytes(lowered)
    non_ascii = np.flatnonzero(data >= 0x80)
    is_lead_byte = data[non_ascii] >= 0xC0
    code_points = to_code_points(as_strings(data[non_ascii], [non_ascii.size]))

    unique_code_points = np.unique(code_points).tolist()
    separators = [
        cp for cp in unique_code_points if unicodedata.category(chr(cp))[0] not in "LMN"
    ]
    data = data.copy()
    data[non_ascii[np.isin(code_points, separators)[np.cumsum(is_lead_byte) - 1]]] = (
        SPACE
    )

    is_unspaced = _character_weights(code_points) > 0
    starts = non_ascii[is_lead_byte][is_unspaced]
    boundaries = np.union1d(starts, starts + 3 + (code_points[is_unspaced] > 0xFFFF))
    ends = offsets[1:] + np.searchsorted(boundaries, offsets[1:], side="right")
    return Words(
        as_strings(np.insert(data, boundaries, SPACE), ends), _is_ascii_separator
    )


def text_weights(tokens: Words) -> np.ndarray:
    """Return the total token weight of each text."""
    weights = _character_weights(
        to_code_points(pc.utf8_slice_codeunits(tokens.vocabulary, 0, 1))
    )
    weights[weights == 0] = WORD_WEIGHT
    return np.bincount(tokens.owners, weights[tokens.ids], tokens.counts.size).astype(
        np.int64
    )


def _character_weights(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's weight, or 0 if it is not in an unspaced script."""
    starts, ends, weights = np.array(_UNSPACED_SCRIPT_RANGES).T
    range_idx = np.searchsorted(starts, code_points, side="right") - 1
    return np.where(
        (range_idx >= 0) & (code_points <= ends[range_idx]), weights[range_idx], 0
    )

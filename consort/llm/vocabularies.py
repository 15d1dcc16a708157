"""Public tokenizers behind one interface, and encoding many texts with them.

Every tokenizer here encodes a space followed by the text, and every token stands for some bytes.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from itertools import repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from consort.llm.words import as_strings, byte_class, utf8_bytes

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"

_BYTE_LEVEL, _PIECES = "byte-level", "pieces"

# A task remembers the tokens of about so many bytes of words, counting what each entry takes.
_MEMORY_BYTES = 160 << 20
_BYTES_PER_ENTRY = 130
_WORDS_PER_CALL = 32

# The bytes with which white space can begin in UTF-8.
_is_whitespace_lead_byte = byte_class([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Vocabulary(NamedTuple):
    """A tokenizer in a form that can be sent to executors.

    Attributes:
        kind: The library that reads ``model``, the contents of the tokenizer's file.
        token_bytes: What each id stands for.
        by_word: Whether no token reaches from one word into the space before the next, so that
            a text has the tokens of its words.
    """

    kind: str
    model: bytes
    token_bytes: list[bytes]
    by_word: bool


class EncodedTexts(NamedTuple):
    """The token ``ids`` of some texts in a row, their ``sizes`` in bytes, and their ``counts``."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray


def load_vocabulary(file: str | os.PathLike, folder: str | None = None) -> Vocabulary:
    """Read a byte-level tokenizer (``.json``) or a SentencePiece model. Executors need not see it.

    Args:
        folder: Where a relative ``file`` lies; by default the folder that ``TOKENIZER_DIR`` names.
    """
    path = Path(folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE, ""), file)
    return (_load_byte_level_vocabulary if path.suffix == ".json" else _pieces)(
        path.read_bytes()
    )


def _load_byte_level_vocabulary(model: bytes) -> Vocabulary:
    settings = json.loads(model)
    splitter = settings["pre_tokenizer"] or {}
    if "ByteLevel" not in json.dumps(splitter) or settings["model"].get(
        "end_of_word_suffix"
    ):
        raise ValueError("the tokenizer's entries do not stand for bytes")
    # Visible Latin-1 characters stand for their own byte, and those from U+0100 on for the rest.
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = dict(
        enumerate((byte for byte in range(256) if byte not in visible), start=0x100)
    )
    entries = tokenizers.Tokenizer.from_buffer(model).get_vocab()
    token_bytes = [b""] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        token_bytes[number] = entry.translate(hidden).encode("latin-1", "ignore")
    by_word = (
        splitter["type"] == "ByteLevel"
        and splitter.get("use_regex", True)
        and not settings["normalizer"]
        and all(token["special"] for token in settings["added_tokens"])
    )
    return Vocabulary(_BYTE_LEVEL, model, token_bytes, by_word)


def _pieces(model: bytes) -> Vocabulary:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def meaning(number: int) -> bytes:
        piece = processor.id_to_piece(number)
        if processor.is_byte(number):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    token_bytes = [meaning(number) for number in range(processor.vocab_size())]
    by_word = not any(re.search(b"[^ ] ", token) for token in token_bytes)
    return Vocabulary(_PIECES, model, token_bytes, by_word)


def _build_encoder(vocabulary: Vocabulary) -> Callable[[list[str]], list[list[int]]]:
    """Gives the ids of strings that begin with a space. Special tokens are plain text."""
    if vocabulary.kind == _PIECES:
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.model)
        return lambda strings: processor.encode(
            [each[1:] for each in strings], num_threads=1
        )

    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.model)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda strings: [
        each.ids
        for each in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]


class JointEncoder:
    """Encodes texts by several tokenizers. Where they allow it, a word is encoded only once.

    A text has no tokens at all if it is empty, or if those of any tokenizer do not spell it.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]) -> None:
        self._by_word = all(each.by_word for each in vocabularies)
        self._spellers = [_SegmentEncoder(each) for each in vocabularies]
        self._forget()

    def encode(self, texts: pa.Array) -> list[EncodedTexts]:
        """The tokens of texts without nulls, by each tokenizer."""
        segments, bounds = _split_segments(texts, self._by_word)
        segments = segments.dictionary_encode()
        places = self._learn(segments.dictionary).take(segments.indices.to_numpy())

        is_spelt = np.logical_and.reduce(
            [pc.binary_length(own) for own in self._spellings]
        )
        has_tokens = np.logical_and.reduceat(is_spelt[places], bounds[:-1])
        has_tokens &= pc.binary_length(texts).to_numpy() > 0
        places = places[np.repeat(has_tokens, np.diff(bounds))]
        bounds = np.append(0, np.cumsum(np.diff(bounds) * has_tokens))

        results = []
        for own, speller in zip(self._spellings, self._spellers):
            data, offsets = utf8_bytes(own.take(places))
            ids = data.view(np.int32)
            counts = np.diff(offsets[bounds]) // ids.itemsize
            results.append(EncodedTexts(ids, speller.sizes.take(ids), counts))
        return results

    def _forget(self) -> None:
        self._places: dict[str, int] = {}
        self._spellings = [pa.array([], pa.large_binary()) for _ in self._spellers]

    def _learn(self, segments: pa.Array) -> np.ndarray:
        """Spell those of some distinct segments that are new, and say where all are kept."""
        held = _BYTES_PER_ENTRY * len(self._places) + 2 * sum(
            s.nbytes for s in self._spellings
        )
        if held > _MEMORY_BYTES:
            self._forget()
        wanted = segments.to_numpy(zero_copy_only=False)
        places = np.fromiter(
            map(self._places.get, wanted, repeat(-1)), np.int64, wanted.size
        )
        if (new := np.flatnonzero(places < 0)).size:
            places[new] = len(self._places) + np.arange(new.size)
            self._places.update(zip(wanted[new], places[new].tolist()))
            spelt = (
                each.spell(segments.take(new), self._by_word) for each in self._spellers
            )
            self._spellings = [
                pa.concat_arrays(both) for both in zip(self._spellings, spelt)
            ]
        return places


class _SegmentEncoder:
    """Gives the ids of segments as bytes, or none where they do not stand for the segment."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encode = _build_encoder(vocabulary)
        self._meanings = pa.array(vocabulary.token_bytes, pa.large_binary())
        self.sizes = pc.binary_length(self._meanings).to_numpy().astype(np.int32)

    def spell(self, segments: pa.Array, in_runs: bool) -> pa.Array:
        """A call costs more than a word, so ``in_runs`` joins words that would be cut apart."""
        data, offsets = utf8_bytes(segments)
        numbers = np.arange(offsets.size)
        joined = (
            _segment_boundary_mask(data)[offsets]
            & (numbers % _WORDS_PER_CALL > 0)
            & in_runs
        )
        runs = as_strings(data, offsets[~joined][1:])
        encoded = pa.array(self._encode(runs.to_pylist()), pa.large_list(pa.int32()))
        spelt, token_starts = utf8_bytes(self._meanings.take(encoded.values))
        run_starts = encoded.offsets.to_numpy()
        is_right = pc.equal(as_strings(spelt, token_starts[run_starts[1:]]), runs)
        if in_runs and is_right.false_count:
            return self.spell(segments, False)

        ids = encoded.values.to_numpy()
        ends = (np.searchsorted(token_starts, offsets) if in_runs else run_starts)[1:]
        spellings = as_strings(ids.view(np.uint8), ends * ids.itemsize).view(
            pa.large_binary()
        )
        return spellings if in_runs else pc.if_else(is_right, spellings, b"")


def _split_segments(texts: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """A space and each text, in segments; the first segment of each, and then their number."""
    nothing, space = pa.array(["", " "], pa.large_string())
    led = pc.binary_join_element_wise(nothing, texts.cast(pa.large_string()), space)
    data, offsets = utf8_bytes(led)
    is_cut = _segment_boundary_mask(data) & by_word
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return as_strings(data, cuts[1:]), np.searchsorted(cuts, offsets)


def _segment_boundary_mask(data: np.ndarray) -> np.ndarray:
    """For each offset up to the end: whether a single space and something visible follow it."""
    is_cut = np.zeros(data.size + 1, bool)
    is_space = data == ord(" ")
    is_cut[1:-2] = is_space[1:-1] & ~is_space[:-2] & ~_is_whitespace_lead_byte(data[2:])
    return is_cut

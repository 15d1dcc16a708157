"""Phrase counting using prefix-free parsing of the corpus (Boucher et al., 2019).

A window of words is a *trigger* if its hash is divisible by a chosen modulus. A *chunk* runs from
the start of one trigger to the end of the next, so adjacent chunks overlap by one window and
boundaries depend on content, not position. The *dictionary* stores each distinct chunk with its
frequency in the parse, so duplicate documents and shared passages are processed only once.

A phrase of at most ``window + 1`` words is fully contained in the chunk where it starts before the
closing trigger. It is counted only in that chunk, weighted by the chunk's frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from consort.llm.batches import split_batches_by_key, chunks
from consort.llm.key_filters import KeyPredicate, build_bloom_filter
from consort.llm.ngrams import make_ngram_keys, hash_words
from consort.llm.packing import (
    group_by_shard,
    pack_columns,
    unpack_numbers,
    unpack_lines,
)
from consort.llm.words import Words, byte_class, concat_ranges, substrings
from consort.sources.scratch import staged

# Segment delimiters, which phrases cannot span, and whitespace that only separates words.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"
_ends_piece = byte_class(_PIECE_ENDS)
_ends_word = byte_class(_PIECE_ENDS + _BLANKS)

# Dictionary bytes per map-side aggregation block and per phrase shard.
_BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 16 << 20
_PACKED_SCHEMA = "shard int, phrases binary, counts binary, lang string"


class ChunkDictionary(NamedTuple):
    """The deduplicated chunks of a prefix-free parse.

    Attributes:
        chunks: Staged table with ``lang``; ``text``, where each word is followed by a space or,
            at the end of a segment, a line feed; ``overlap``, the number of trailing words shared
            with the next chunk; and ``frequency``.
        window: Trigger length in words.
        text_bytes: Total size of the chunk texts in bytes.
    """

    chunks: DataFrame
    window: int
    text_bytes: int


def prefix_free_parse(docs: DataFrame, window: int, modulus: int) -> ChunkDictionary:
    """Parse each full ``text`` into chunks per ``lang``, lowercasing A-Z. Neither may be null.

    Args:
        modulus: On average, one in ``modulus`` windows is a trigger.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunks(batch["text"]):
                yield _split_into_chunks(batch[row_slice], window, modulus)

    parsed = docs.mapInArrow(parse_batches, "lang string, text string, overlap int")
    distinct = staged(
        parsed.groupBy(parsed.columns).agg(count("*").alias("frequency")), "chunks"
    )
    text_bytes = distinct.agg(F.sum(octet_length("text"))).first()[0]
    return ChunkDictionary(distinct, window, text_bytes or 0)


def count_phrases(
    dictionary: ChunkDictionary, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Count phrases of up to ``window + 1`` words, with one pass per phrase length.

    Counts are exact because phrases are compared by text. Hashes are only used to assign shards
    and to prune most phrases with an infrequent subphrase before the shuffle.

    Returns:
        Two DataFrames: ``lang``, ``phrase`` and ``count`` for phrases (including single words)
        that occur at least ``min_count`` times; and the total number of ``words`` per ``lang``.
    """
    word_counts = staged(_count_phrases_of_length(dictionary, 1, 1, None), "words")
    levels = [word_counts.where(col("count") >= min_count)]
    for length in range(2, dictionary.window + 2):
        counts = _count_phrases_of_length(
            dictionary, length, min_count, build_bloom_filter(levels[-1])
        )
        levels.append(staged(counts, "phrases"))
    totals = word_counts.groupBy("lang").agg(F.sum("count").alias("words"))
    return reduce(DataFrame.union, levels).drop("key"), totals


class _SegmentedWords(Words):
    """Tokenized words with segment boundary flags."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts, _ends_word)

    @cached_property
    def ends_piece(self) -> np.ndarray:
        is_boundary = np.zeros(self.starts.size + 1, bool)
        is_boundary[
            np.searchsorted(self.starts, np.flatnonzero(_ends_piece(self.data)))
        ] = True
        return is_boundary[1:]

    def keys(self, length: int) -> np.ndarray:
        """Hash the ``length``-word n-gram starting at each word, wrapping at the array's end."""
        keys = hash_words(self)
        for _ in range(length - 1):
            keys = make_ngram_keys(keys, np.roll(keys, -1))
        return keys


def _split_into_chunks(
    batch: pa.RecordBatch, window: int, modulus: int
) -> pa.RecordBatch:
    words = _SegmentedWords(pc.ascii_lower(batch["text"]))
    window_starts = words.window_starts(window)
    triggers = window_starts[words.keys(window)[window_starts] % modulus == 0]
    starts = np.union1d(triggers, words.bounds[:-1][words.counts > 0])
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    next_starts = np.append(starts, words.bounds[-1])[1:]
    overlaps = np.where(next_starts < words.bounds[rows + 1], window, 0).astype(
        np.int32
    )

    buffer, offsets = words.spaced()
    data = np.frombuffer(buffer, np.uint8).copy()
    data[offsets[1:][words.ends_piece] - 1] = ord("\n")
    texts = substrings(data, offsets[starts], offsets[next_starts + overlaps]).cast(
        pa.string()
    )
    return pa.record_batch(
        {"lang": batch["lang"].take(rows), "text": texts, "overlap": overlaps}
    )


def _count_phrases_of_length(
    dictionary: ChunkDictionary,
    length: int,
    min_count: int,
    is_frequent: KeyPredicate | None,
) -> DataFrame:
    parallelism = dictionary.chunks.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(dictionary.text_bytes / _SHARD_BYTES), 2 * parallelism)

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, block in split_batches_by_key(batches, "lang", _BLOCK_BYTES):
            phrases, keys, counts = _count_block_phrases(block, length, is_frequent)
            packed = pack_columns(
                "shard", keys % num_shards, phrases=phrases, counts=counts
            )
            yield pa.record_batch(
                {**packed, "lang": pa.repeat(language, len(packed["shard"]))}
            )

    def merge_counts(shard: pa.Table) -> pa.Table:
        phrases, rows = unpack_lines(shard["phrases"])
        languages = shard["lang"].combine_chunks().dictionary_encode()
        counts = unpack_numbers(shard["counts"], np.int64)
        entries = pa.table(
            {"lang": languages.indices.take(rows), "phrase": phrases, "n": counts}
        )
        totals = entries.group_by(["lang", "phrase"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        totals = totals.filter(pc.field("n_sum") >= min_count)
        return pa.table(
            {
                "lang": languages.dictionary.take(totals["lang"]),
                "phrase": totals["phrase"].cast(pa.string()),
                "key": _SegmentedWords(totals["phrase"].combine_chunks()).keys(length)[
                    ::length
                ],
                "count": totals["n_sum"],
            }
        )

    partial_counts = dictionary.chunks.mapInArrow(pack_partial_counts, _PACKED_SCHEMA)
    schema = "lang string, phrase string, key long, count long"
    return group_by_shard(partial_counts, "shard", num_shards).applyInArrow(
        merge_counts, schema
    )


def _count_block_phrases(
    block: pa.RecordBatch, length: int, is_frequent: KeyPredicate | None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct phrases in a block of chunks, with their hashes and weighted counts.

    Phrases that start in a chunk's trailing overlap are counted in the next chunk.
    """
    words = _SegmentedWords(block["text"])
    non_overlap_counts = words.counts - block["overlap"].to_numpy()
    is_phrase_start = np.zeros(words.starts.size, bool)
    is_phrase_start[concat_ranges(words.bounds[:-1], non_overlap_counts)] = True
    for offset in range(length - 1):
        is_phrase_start &= ~np.roll(words.ends_piece, -offset)
    keys = words.keys(max(length - 1, 1))
    if is_frequent:
        frequent_mask = is_frequent(keys)
        is_phrase_start &= frequent_mask & np.roll(frequent_mask, -1)

    starts = np.flatnonzero(is_phrase_start)
    ids = np.zeros_like(starts)
    for offset in range(length):
        ids, uniques = pd.factorize(
            ids * len(words.vocabulary) + words.ids[starts + offset]
        )
    counts, positions = np.zeros((2, uniques.size), np.int64)
    np.add.at(counts, ids, block["frequency"].to_numpy()[words.owners[starts]])
    positions[ids] = starts

    parts = (
        words.vocabulary.take(words.ids[positions + offset]) for offset in range(length)
    )
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
    keys = (
        make_ngram_keys(keys[positions], keys[positions + 1])
        if length > 1
        else keys[positions]
    )
    return phrases, keys, counts

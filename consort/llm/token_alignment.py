"""Align the tokens of two tokenizers, A and B, by byte offset.

Two tokens are *linked* if their byte ranges overlap. One of them then contains the start of the
other, so two as-of joins find all links: from each A token's start to the B token that covers it,
and vice versa. A link whose tokens end at the same byte closes a *group*, a minimal span that
starts and ends on a token boundary in both tokenizations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)

from consort.llm.batches import Kernel, apply_kernel_per_task
from consort.llm.columns import unique_column_name, with_derived_columns
from consort.llm.joins import get_broadcast_threshold, lookup_join
from consort.llm.vocabularies import EncodedTexts, JointEncoder, Vocabulary
from consort.llm.words import as_strings, utf8_bytes
from consort.sources.scratch import staged

COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
DETAIL_COLUMN_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "links": "array<struct<a: int, b: int>>",
    "groups": "string",
    "id_pairs": "array<long>",
    "pair_links": "array<int>",
}

# An id pair is packed into one integer: the A id, followed by this many bits for the B id.
ID_BITS = 21

# Delimiters after an id in ``groups``: within one side of a group, after that side, and at end of text.
_A_ID_DELIMITERS = (",", "|", "|")
_B_ID_DELIMITERS = (",", ";", "")

_BYTES_PER_PAIR = 40
_PAIR_BATCH_SIZE = 1 << 20


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    details: Sequence[str] = tuple(DETAIL_COLUMN_TYPES),
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and align the tokens.

    Requires no shuffle. A text has no tokens if it is null or empty, or if either tokenization
    fails to round-trip. Its counts are then 0 and its details empty. Duplicates get equal results.

    Args:
        details: The detail columns to add. ``a_ids`` and ``b_ids`` are the token ids. ``links``
            are sorted pairs of indices into them. ``groups`` has the format ``a1,a2|b1;a3|b2,b3``.
            ``id_pairs`` are the distinct linked ids as ``a << ID_BITS | b``, in ascending order,
            and ``pair_links`` holds the link count of each pair.

    Returns:
        The input rows with ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and the detail columns,
        which replace any columns of the same name.
    """
    if max(len(a.token_bytes), len(b.token_bytes)) > 1 << ID_BITS:
        raise ValueError(f"a vocabulary may have {1 << ID_BITS} entries at most")
    names = [*COUNT_COLUMNS, *details]
    broadcast_vocabs = docs.sparkSession.sparkContext.broadcast([tuple(a), tuple(b)])

    def create_kernel() -> Kernel:
        vocabularies = [Vocabulary(*fields) for fields in broadcast_vocabs.value]
        encoder = JointEncoder(vocabularies)
        labels = _IdLabels(*vocabularies)
        return lambda texts: _Alignment(*encoder.encode(texts)).columns(names, labels)

    schema = ", ".join(
        f"{name} {DETAIL_COLUMN_TYPES[name] if name in details else 'long'}"
        for name in names
    )
    aligned = apply_kernel_per_task("text", create_kernel, schema)
    return with_derived_columns(
        docs, aligned, lambda struct: {name: struct[name] for name in names}
    )


def count_id_pairs(aligned: DataFrame) -> DataFrame:
    """Aggregate ``id_pairs`` across all rows into a mapping between the two vocabularies.

    Counts are partially aggregated before the shuffle, and the vocabularies bound the result size.

    Returns:
        ``a_id``, ``b_id``, the number of ``documents`` that link them (including duplicates), and
        ``is_best``, which is true if no pair with the same A id has a higher count.
    """
    pair = col("pair")
    pairs = aligned.select(explode("id_pairs").alias("pair"))
    pair_counts = pairs.groupBy(pair).agg(count("*").alias("documents"))
    a_id = shiftright(pair, ID_BITS).cast("int")
    b_id = (pair % (1 << ID_BITS)).cast("int")
    pair_counts = pair_counts.select(
        a_id.alias("a_id"), b_id.alias("b_id"), "documents"
    )
    max_count = expr("max(documents) OVER (PARTITION BY a_id)")
    return pair_counts.withColumn("is_best", col("documents") == max_count)


def score_agreement(aligned: DataFrame) -> DataFrame:
    """Score how well each row's links agree with the whole corpus. The input is evaluated once.

    Returns:
        The input rows with ``n_best``, the number of links whose id pair ``is_best``, and
        ``count_sum``, the sum of ``documents`` over the row's links. Both are 0 for rows without
        links, and replace any columns of the same name.
    """
    id_col = unique_column_name(aligned, "number")
    df = staged(aligned.withColumn(id_col, monotonically_increasing_id()), "aligned")
    key = (shiftleft(col("a_id").cast("long"), ID_BITS) + col("b_id")).alias("key")
    pairs = staged(count_id_pairs(df).select(key, "documents", "is_best"), "id-pairs")

    def extract_scores(scores: Column) -> dict[str, Column]:
        return {
            name: coalesce(scores[name], lit(0)) for name in ("n_best", "count_sum")
        }

    if pairs.count() * _BYTES_PER_PAIR <= get_broadcast_threshold(df.sparkSession):
        pairs_pdf = pairs.toArrow().to_pandas().set_index("key")
        broadcast_pairs = df.sparkSession.sparkContext.broadcast(pairs_pdf)

        @arrow_udf("n_best long, count_sum long")
        def score_batch(id_pairs: pa.Array, pair_links: pa.Array) -> pa.Array:
            return _compute_agreement(broadcast_pairs.value, id_pairs, pair_links)

        return with_derived_columns(
            df, score_batch("id_pairs", "pair_links"), extract_scores
        ).drop(id_col)

    def weight_by_link_count(pair: Column) -> dict[str, Column]:
        n_links = col("pair_links").cast("long")
        return {
            "best": when(pair["is_best"], n_links),
            "counted": n_links * pair["documents"],
        }

    links = df.select(id_col, inline(arrays_zip("id_pairs", "pair_links")))
    links = lookup_join(
        links, col("id_pairs"), pairs, weight_by_link_count, spread_by=id_col
    )
    totals = links.groupBy(col(id_col).alias("key"))
    totals = totals.agg(
        F.sum("best").alias("n_best"), F.sum("counted").alias("count_sum")
    )
    return lookup_join(
        df, col(id_col), staged(totals, "agreement"), extract_scores, id_col
    ).drop(id_col)


def _compute_agreement(
    pairs: pd.DataFrame, id_pairs: pa.ListArray, pair_links: pa.ListArray
) -> pa.Array:
    sums = np.zeros((2, len(id_pairs)), np.int64)
    ends = np.cumsum(id_pairs.value_lengths().to_numpy())
    keys = id_pairs.flatten().to_numpy()
    link_counts = pair_links.flatten().to_numpy()
    for start in range(0, keys.size, _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        indices = pairs.index.get_indexer(keys[batch])
        for total, name in zip(sums, ("is_best", "documents")):
            prefix_sums = np.append(
                0, np.cumsum(pairs[name].to_numpy()[indices] * link_counts[batch])
            )
            total += np.diff(
                prefix_sums[np.clip(ends - start, 0, indices.size)], prepend=0
            )
    return pa.StructArray.from_arrays(list(sums), ["n_best", "count_sum"])


class _IdLabels:
    """Precomputed strings for every combination of token id and delimiter in ``groups``."""

    def __init__(self, a: Vocabulary, b: Vocabulary) -> None:
        self.first_of_b = len(a.token_bytes) * len(_A_ID_DELIMITERS)
        sides = ((a, _A_ID_DELIMITERS), (b, _B_ID_DELIMITERS))
        labels = [
            f"{token_id}{delimiter}"
            for vocabulary, delimiters in sides
            for token_id in range(len(vocabulary.token_bytes))
            for delimiter in delimiters
        ]
        self.texts = pa.array(labels, pa.large_string())


class _Alignment:
    """The links and groups for a batch of texts. Token indices are global across the batch."""

    def __init__(self, a: EncodedTexts, b: EncodedTexts) -> None:
        self._a, self._b = a, b
        a_spans, b_spans = _Spans.of(a), _Spans.of(b)
        a_to_b = _find_covering_tokens(a_spans, b_spans)
        b_to_a = _find_covering_tokens(b_spans, a_spans)
        # Tokens with the same start offset match in both joins, so deduplicate their link.
        b_only = np.flatnonzero(a_spans.starts[b_to_a] < b_spans.starts)
        self._a_linked = np.concatenate([np.arange(a_to_b.size), b_to_a[b_only]])
        self._b_linked = np.concatenate([a_to_b, b_only])
        self._owners = a_spans.docs[self._a_linked]
        self._closing = np.flatnonzero(
            a_spans.ends[self._a_linked] == b_spans.ends[self._b_linked]
        )

    def columns(self, names: Sequence[str], labels: _IdLabels) -> dict:
        """Return the requested count and detail columns, with one value per text."""
        result = {
            "n_a": self._a.counts,
            "n_b": self._b.counts,
            "n_groups": self._per_text(self._owners[self._closing]),
            "n_links": self._per_text(self._owners),
            "a_ids": _to_list_array(self._a.ids, self._a.counts),
            "b_ids": _to_list_array(self._b.ids, self._b.counts),
        }
        if "links" in names:
            result["links"] = _to_list_array(self._places(), result["n_links"])
        if "groups" in names:
            result["groups"] = self._groups(labels)
        if "id_pairs" in names or "pair_links" in names:
            result["id_pairs"], result["pair_links"] = self._id_pairs()
        return {name: result[name] for name in names}

    def _per_text(self, doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, minlength=self._a.counts.size)

    def _places(self) -> pa.StructArray:
        order = np.argsort(self._a_linked + self._b_linked, kind="stable")
        positions = [
            (indices - (np.cumsum(encoded.counts) - encoded.counts)[self._owners])[
                order
            ].astype(np.int32)
            for encoded, indices in (
                (self._a, self._a_linked),
                (self._b, self._b_linked),
            )
        ]
        return pa.StructArray.from_arrays(positions, ["a", "b"])

    def _id_pairs(self) -> tuple[pa.Array, pa.Array]:
        a_ids = self._a.ids[self._a_linked]
        b_ids = self._b.ids[self._b_linked]
        packed_keys = (self._owners << ID_BITS | a_ids) << ID_BITS | b_ids
        unique_keys, link_counts = np.unique(packed_keys, return_counts=True)
        pair_counts = self._per_text(unique_keys >> 2 * ID_BITS)
        pairs = unique_keys & (1 << 2 * ID_BITS) - 1
        return _to_list_array(pairs, pair_counts), _to_list_array(
            link_counts.astype(np.int32), pair_counts
        )

    def _groups(self, labels: _IdLabels) -> pa.Array:
        def label_tokens(
            encoded: EncodedTexts, linked_indices: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            """Return each token's label index and each group's exclusive end offset, in tokens."""
            delimiter_ids = np.zeros(encoded.ids.size, np.int8)
            delimiter_ids[linked_indices[self._closing]] = 1
            delimiter_ids[np.cumsum(encoded.counts)[encoded.counts > 0] - 1] = 2
            return (
                encoded.ids * len(_A_ID_DELIMITERS) + delimiter_ids,
                np.flatnonzero(delimiter_ids) + 1,
            )

        a_labels, a_ends = label_tokens(self._a, self._a_linked)
        b_labels, b_ends = label_tokens(self._b, self._b_linked)
        run_lengths = np.column_stack(
            [np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)]
        ).ravel()
        is_a = np.repeat(np.tile([True, False], a_ends.size), run_lengths)
        merged = np.empty(is_a.size, np.int32)
        merged[np.flatnonzero(is_a)] = a_labels
        merged[np.flatnonzero(~is_a)] = b_labels + labels.first_of_b
        data, offsets = utf8_bytes(labels.texts.take(merged))
        ends = offsets[np.cumsum(self._a.counts + self._b.counts)]
        return as_strings(data, ends).cast(pa.string())


class _Spans(NamedTuple):
    """Each token's document index and byte range. Offsets span the whole batch, so they are sorted."""

    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, encoded: EncodedTexts) -> _Spans:
        ends = np.cumsum(encoded.sizes, dtype=np.int64)
        return cls(
            np.repeat(np.arange(encoded.counts.size), encoded.counts),
            ends - encoded.sizes,
            ends,
        )


def _find_covering_tokens(source: _Spans, target: _Spans) -> np.ndarray:
    """For each source token, find the last target token in its document starting at or before it."""
    source_pdf = pd.DataFrame({"doc": source.docs, "start": source.starts}, copy=False)
    target_pdf = pd.DataFrame({"doc": target.docs, "start": target.starts}, copy=False)
    target_pdf["token"] = np.arange(len(target_pdf))
    return pd.merge_asof(source_pdf, target_pdf, on="start", by="doc")[
        "token"
    ].to_numpy()


def _to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )

"""Tests for token alignment against a reference that encodes whole texts and aligns them by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate, groupby
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from consort.llm.queries import read_table, tokenizer_agreement
from consort.llm.token_alignment import align_tokens, count_id_pairs, score_agreement
from consort.llm.vocabularies import (
    TOKENIZER_FOLDER_VARIABLE,
    JointEncoder,
    load_vocabulary,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Synthetic fragments covering every kind of whitespace, special token and byte fallback.
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1f",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "\x00",
]
FRAGMENTS += ["the", "It's", "'ll", "123", "é", "日本語", "🙂", "“", "..."]
FRAGMENTS += ["<|endoftext|>", "<s>", "<0x41>"]


@cache
def vocabularies() -> tuple:
    return tuple(map(load_vocabulary, TOKENIZER_FILES))


@cache
def libraries() -> tuple:
    byte_bpe_path, sp_model_path = (
        str(Path(os.environ[TOKENIZER_FOLDER_VARIABLE], file))
        for file in TOKENIZER_FILES
    )
    byte_tokenizer = tokenizers.Tokenizer.from_file(byte_bpe_path)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=sp_model_path
    )


def reference_tokens(text: str | None) -> list[list[int]]:
    if not text:
        return [[], []]
    byte_tokenizer, sp_tokenizer = libraries()
    encodings = [
        byte_tokenizer.encode(f" {text}", add_special_tokens=False).ids,
        sp_tokenizer.encode(text),
    ]
    decoded = [
        b"".join(vocab.token_bytes[token_id] for token_id in ids)
        for vocab, ids in zip(vocabularies(), encodings)
    ]
    return encodings if decoded == [f" {text}".encode()] * 2 else [[], []]


def reference_alignment(text: str | None) -> dict:
    encodings = reference_tokens(text)
    token_sizes = [
        [len(vocab.token_bytes[token_id]) for token_id in ids]
        for vocab, ids in zip(vocabularies(), encodings)
    ]
    byte_to_token = [
        [index for index, size in enumerate(sizes) for _ in range(size)]
        for sizes in token_sizes
    ]
    links = sorted(set(zip(*byte_to_token)))
    shared_boundaries = set(accumulate(token_sizes[0])) & set(
        accumulate(token_sizes[1])
    )
    groups_by_tokenizer = []
    for ids, sizes in zip(encodings, token_sizes):
        group_ids = accumulate(
            (end in shared_boundaries for end in accumulate(sizes)), initial=0
        )
        groups = groupby(zip(ids, group_ids), key=lambda token: token[1])
        groups_by_tokenizer.append(
            [",".join(str(token_id) for token_id, _ in group) for _, group in groups]
        )
    return {
        "counts": (*map(len, encodings), len(shared_boundaries), len(links)),
        "ids": encodings,
        "links": links,
        "pairs": [(encodings[0][a], encodings[1][b]) for a, b in links],
        "groups": ";".join(map("|".join, zip(*groups_by_tokenizer))),
    }


def reference_agreement(
    alignments: list[dict],
) -> tuple[Counter, list[tuple[int, int]]]:
    counts = Counter(
        pair for alignment in alignments for pair in set(alignment["pairs"])
    )
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return counts, [
        (
            sum(counts[p] == max_counts[p[0]] for p in alignment["pairs"]),
            sum(map(counts.get, alignment["pairs"])),
        )
        for alignment in alignments
    ]


def test_token_bytes_round_trip_library_encodings():
    text = "".join(FRAGMENTS) + "".join(map(chr, range(1, 0x800)))
    assert all(reference_tokens(text))
    assert all(vocab.by_word for vocab in vocabularies())
    with pytest.raises(ValueError, match="bytes"):
        load_vocabulary("word_bpe_49k.json")


@cache
def encoder(by_word: bool) -> JointEncoder:
    return JointEncoder([vocab._replace(by_word=by_word) for vocab in vocabularies()])


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    ),
    st.booleans(),
)
def test_per_word_encoding_matches_whole_text_encoding(texts, by_word):
    expected = [reference_tokens(text) for text in texts]
    for vocab_index, encoded in enumerate(encoder(by_word).encode(pa.array(texts))):
        assert encoded.ids.tolist() == [
            token_id for encodings in expected for token_id in encodings[vocab_index]
        ]
        assert encoded.counts.tolist() == [
            len(encodings[vocab_index]) for encodings in expected
        ]


def test_links_groups_and_agreement_match_brute_force_on_edge_cases(either):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a▁b",
        " ".join(FRAGMENTS),
        *[prose(1)] * 3,
        prose(2, 1500),
    ]
    expected = [reference_alignment(text) for text in texts]
    counts, agreement = reference_agreement(expected)

    docs_df = documents(either, texts, [None] * len(texts))
    docs_df = with_conflicting_columns(docs_df, "groups", "n_best", "_number")
    aligned_df = align_tokens(docs_df, *vocabularies())
    rows = sorted(
        score_agreement(aligned_df).collect(), key=lambda row: texts.index(row.text)
    )
    assert_conflicting_columns_preserved(rows)
    assert [(row.n_best, row.count_sum) for row in rows] == agreement
    for row, alignment in zip(rows, expected):
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == alignment["counts"]
        assert [row.a_ids, row.b_ids] == alignment["ids"]
        assert (row.links, row.groups) == (alignment["links"], alignment["groups"])
    assert rows[texts.index("a▁b")].n_a == 0
    assert {
        row[:2]: row.documents for row in count_id_pairs(aligned_df).collect()
    } == counts


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_agreement_is_zero_without_tokens(spark, texts):
    rows = score_agreement(
        align_tokens(documents(spark, texts), *vocabularies())
    ).collect()
    assert [(row.n_links, row.n_best, row.count_sum) for row in rows] == [
        (0, 0, 0)
    ] * len(texts)


def test_sample_digests_match_brute_force(spark, small_tables):
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    alignments = [reference_alignment(text) for text in texts.values()]
    groups = [alignment["groups"] for alignment in alignments]
    digests = [text and hashlib.sha256(text.encode()).hexdigest() for text in groups]
    expected = zip(texts, alignments, reference_agreement(alignments)[1], digests)
    assert sorted(
        map(tuple, tokenizer_agreement(spark, small_tables).collect())
    ) == sorted(
        (doc_id, *alignment["counts"], *agreement, digest)
        for doc_id, alignment, agreement, digest in expected
    )

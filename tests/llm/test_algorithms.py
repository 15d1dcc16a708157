"""The algorithms that run inside tasks, against exhaustive search."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from consort.llm import crf
from consort.llm.batches import chunks
from consort.llm.fitting import minimise_lbfgs
from consort.llm.label_model import LabelModel, fit_label_model, fit_span_classifier
from consort.llm.lines import Lines
from consort.llm.min_cut import min_cut_labels
from consort.llm.tiling import greedy_tiles
from consort.llm.trie_join import find_close_pairs
from tests.llm import brute_force

no_deadline = settings(deadline=None, derandomize=True)
seeds = st.integers(0, 10_000)


@no_deadline
@given(st.lists(st.text("ab#É𝔘 \t\n\n", max_size=80), max_size=5))
def test_line_and_word_counts(texts):
    lines = Lines(pa.array(["skipped", *texts], pa.string())[1:])
    per_line = [
        lines.chars,
        lines.total("markup"),
        lines.is_duplicate,
        lines.repeated_words,
    ]
    counts = zip(lines.words.counts, *map(lines.per_text, per_line))
    assert list(counts) == [brute_force.text_counts(text) for text in texts]


def test_chunks_cover_all_texts_and_never_divide_one():
    texts = pa.array(["x" * size for size in (3, 3, 50, 0, 3)])
    assert [(part.start, part.stop) for part in chunks(texts, 8)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


@no_deadline
@given(seeds, st.lists(st.integers(0, 6), max_size=4))
def test_crf_inference_equals_enumeration(seed, lengths):
    draw = np.random.default_rng(seed)
    scores = draw.normal(0, 2, sum(lengths))
    transitions = draw.normal(0, 2, (2, 2))
    best = []
    marginals = []
    log_partition = 0.0
    expected = np.zeros((2, 2))
    for own in filter(len, np.split(scores, np.cumsum(lengths, dtype=int))):
        paths = np.array(list(product([0, 1], repeat=own.size)))
        weights = np.exp(
            paths @ own + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best += paths[weights.argmax()].tolist()
        marginals += (weights @ paths / weights.sum()).tolist()
        log_partition += np.log(weights.sum())
        np.add.at(
            expected, (paths[:, :-1], paths[:, 1:]), weights[:, None] / weights.sum()
        )

    chains = crf.Chains(np.array(lengths, int))
    posterior = crf.forward_backward(scores, transitions, chains)
    assert crf.viterbi(scores, transitions, chains).tolist() == best
    assert posterior.marginals.tolist() == pytest.approx(marginals)
    assert posterior.log_partition == pytest.approx(log_partition)
    assert posterior.transitions == pytest.approx(expected)


def test_crf_learns_from_partly_labelled_chains():
    draw = np.random.default_rng(1)
    truth = np.repeat(draw.integers(0, 2, 300), 8)
    features = crf.Features(
        np.column_stack([np.ones(truth.size), draw.normal(truth * 1.5)])
    )
    labels = np.where(draw.random(truth.size) < 0.6, truth, crf.UNKNOWN)
    chains = crf.Chains(np.full(100, 24))
    neutral = crf.Crf(np.zeros(2), np.zeros((2, 2)))
    model = crf.fit_crf(features, labels, chains, neutral, penalty=0.1)
    decoded = crf.viterbi(features.scores(model.weights), model.transitions, chains)
    assert (
        np.mean(decoded == truth)
        > np.mean((features.dense[:, 1] > 0.75) == truth) + 0.1
    )


def test_a_fit_that_is_cut_short_says_so():
    with pytest.warns(RuntimeWarning, match="not converged"):
        minimise_lbfgs(
            lambda x: (((x - 9) ** 4).sum(), 4 * (x - 9) ** 3),
            np.zeros(1),
            0.0,
            max_steps=2,
        )


@no_deadline
@given(seeds, st.integers(0, 8))
def test_the_minimum_cut_is_the_cheapest_labelling(seed, size):
    draw = np.random.default_rng(seed)
    gains = draw.integers(-9, 10, size).tolist()
    edges = [
        (*pair, draw.integers(7))
        for pair in combinations(range(size), 2)
        if draw.integers(2)
    ]

    def cost(labels):
        cut = sum(
            weight for one, other, weight in edges if labels[one] != labels[other]
        )
        return cut - np.dot(gains, labels), sum(labels)

    assert tuple(min_cut_labels(gains, edges)) == min(
        product([False, True], repeat=size), key=cost
    )


@no_deadline
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(1, 3), max_size=40),
    seeds,
)
def test_tiles_are_those_of_plain_greedy_search(item, doc, seed):
    tiles = greedy_tiles(
        np.array(item, np.uint64), np.array(doc, np.uint64), 1 + seed % 4
    )
    assert tiles == brute_force.greedy_tiles(item, doc, 1 + seed % 4)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_the_descent_finds_each_pair_within_both_budgets_once(distance):
    draw = np.random.default_rng(distance)
    flips = np.uint64(1) << draw.choice([0, 1, 9, 31, 32, 40, 62, 63], (150, 4)).astype(
        np.uint64
    )
    keys = np.unique(
        np.bitwise_xor.reduce(flips, axis=1) ^ np.uint64(0xDEADBEEF12345678)
    )
    found = [
        pair for batch in find_close_pairs(keys, 0, 0, distance) for pair in zip(*batch)
    ]
    differences = {
        (a, b): int(keys[a] ^ keys[b]) for a, b in combinations(range(keys.size), 2)
    }
    assert sorted(found) == [
        pair
        for pair, bits in differences.items()
        if bits.bit_count() <= distance and (bits >> 32).bit_count() <= distance // 2
    ]


def test_expectation_maximisation_finds_the_unreliable_labeler_and_a_useful_shape():
    draw = np.random.default_rng(2)
    truth = draw.choice([-1, 1], 4000)
    votes = truth[:, None] * np.where(
        draw.random((4000, 4)) < [0.95, 0.9, 0.8, 0.5], 1, -1
    )
    votes *= draw.random(votes.shape) < 0.8
    counts = np.ones(4000)
    is_certain = np.zeros(4000, bool)
    model = fit_label_model(votes, counts, is_certain, LabelModel(0.5, np.full(4, 0.7)))
    says = model.weights()[1:]
    assert says[0] > says[1] > says[2] > 1 and says[3] < 0.3
    assert (
        fit_span_classifier(model, votes, truth[:, None] > 0, counts, is_certain)[-1]
        > 0
    )


@pytest.mark.parametrize("scale", [1, 1e3, 1e9])
@pytest.mark.parametrize("counts", [(1, 0, 0), (1, 1, 0), (1, 0, 99), (1, 9, 9)])
def test_a_lone_labeler_is_believed_at_any_size_and_mix_of_the_corpus(scale, counts):
    votes = np.array([[1, 0], [-1, 0], [0, 0]])
    is_certain = np.zeros(3, bool)
    counts = scale * np.array(counts)
    prior = LabelModel(0.5, np.full(2, 0.9))
    model = fit_label_model(votes, counts, is_certain, prior)
    bias, vote, _, silence = fit_span_classifier(
        model, votes, np.zeros((3, 0)), counts, is_certain
    )
    assert bias + vote > 1 and bias - vote < -1 and bias + silence < -1

"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import xxhash

from consort.llm.lines import _FUNCTION_WORDS, _NOTICE_WORDS, _SENTENCE_TERMINATORS

END = None

_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def line_features(text: str | None) -> list[tuple[list[str], dict[str, float]]]:
    """Return the words and features of each non-blank line."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    repeated = {
        i + k
        for i, gram in enumerate(ngrams)
        if ngrams.count(gram) > 1
        for k in range(5)
    }
    results, offset = [], 0
    for i, line in enumerate(lines):
        line_words = words(line)
        n_words, chars = len(line_words), "".join(line_words)
        categories = [
            "S" if c in "#*$%&|<>" else unicodedata.category(c) for c in chars
        ]
        capitalised = [unicodedata.category(word[0]) == "Lu" for word in line_words]
        normalised = [word.lower().strip(".,;:!?()\"'") for word in line_words]
        has_alnum = [
            any(unicodedata.category(c)[0] in "LMN" for c in word)
            for word in line_words
        ]
        features = {
            "bias": 1,
            "length": math.log1p(min(n_words, 150)) / 5,
            "word_length": min(len(chars) / n_words, 20) / 10,
            "symbols": sum(category[0] not in "LMNP" for category in categories)
            / len(chars),
            "digits": sum(category[0] == "N" for category in categories) / len(chars),
            "shouting": (categories.count("Lu") - sum(capitalised)) / len(chars),
            "exclamations": sum("!" in word or "?" in word for word in line_words)
            / n_words,
            "separators": has_alnum.count(False) / n_words,
            "title_case": sum(capitalised) / n_words,
            "function_words": sum(word in _FUNCTION_WORDS for word in normalised)
            / n_words,
            "notice_words": sum(word in _NOTICE_WORDS for word in normalised) / n_words,
            "stutter": sum(prev == word for prev, word in pairwise(line_words))
            / n_words,
            "repetition": len(repeated & set(range(offset, offset + n_words)))
            / n_words,
            "duplicate": line in lines[:i],
            "starts_sentence": capitalised[0],
            "ends_sentence": chars[-1] in _SENTENCE_TERMINATORS,
        }
        results.append((line_words, features))
        offset += n_words
    return results


def score_labellings(
    scores: list[float], transitions: np.ndarray
) -> dict[tuple, float]:
    """Score every possible binary label sequence of a linear chain."""
    return {
        labels: np.dot(labels, scores)
        + sum(transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=len(scores))
    }


def simhash(text: str | None, size: int = 3) -> int:
    tokens = lowercase_words(text)
    if not tokens:
        return 0
    shingles = [
        " ".join(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > hashes.size
    )


def hamming_groups(keys: set[int], max_distance: int) -> dict[int, int]:
    """Map each unsigned key to the smallest key in its connected component.

    Two keys share an edge if their Hamming distance is at most ``max_distance``.
    """
    sorted_keys = np.array(sorted(keys), np.uint64)
    groups = {}
    for root in sorted_keys.tolist():
        stack = [root]
        while stack:
            if (key := stack.pop()) not in groups:
                groups[key] = root
                is_close = (
                    np.bitwise_count(sorted_keys ^ np.uint64(key)) <= max_distance
                )
                stack += sorted_keys[is_close].tolist()
    return groups


def greedy_tiles(item: list, doc: list, min_match: int) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(i: int, d: int) -> int:
        mismatches = (k for k, (a, b) in enumerate(zip(item[i:], doc[d:])) if a != b)
        return next(mismatches, min(len(item) - i, len(doc) - d))

    while item and doc:
        neg_length, i, d = min(
            (-match_length(i, d), i, d)
            for i in range(len(item))
            for d in range(len(doc))
        )
        if (length := -neg_length) < min_match:
            break
        tiles.append((i, d, length))
        item[i : i + length], doc[d : d + length] = ["item"] * length, ["doc"] * length
    return tiles


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


class SuffixTree:
    """Probabilistic suffix tree backed by dicts keyed on word tuples."""

    def __init__(
        self, texts: list, depth: int, min_count: int, min_gain: float, smoothing: float
    ):
        self.depth, self.smoothing = depth, smoothing
        self.following: dict[tuple, Counter] = defaultdict(Counter)
        for text in texts:
            for history, word in self._steps(text):
                for start in range(len(history) + 1):
                    self.following[history[start:]][word] += 1
        self.root = self.following.pop((), Counter())
        self.tokens = self.root.total()

        self.states: dict[tuple, dict] = {}
        for context in sorted(self.following, key=len):
            total = self.following[context].total()
            frequent = {
                w: c for w, c in self.following[context].items() if c >= min_count
            }
            bins = [(c, self.probability(context[1:], w)) for w, c in frequent.items()]
            bins.append((total - sum(c for c, _ in bins), 1 - sum(p for _, p in bins)))
            gain = sum(c * math.log(c / total / p) for c, p in bins if c)
            if frequent and gain >= min_gain * len(frequent):
                self.states[context] = frequent

    def probability(self, context: tuple, word: str | None) -> float:
        if not context:
            return (self.root[word] + 0.5) / (self.tokens + 0.5 * (len(self.root) + 1))
        parent_prob = self.probability(context[1:], word)
        frequent = self.states.get(context)
        if frequent is None:
            return parent_prob
        if word in frequent:
            total = self.following[context].total()
            return (frequent[word] + self.smoothing * parent_prob) / (
                total + self.smoothing
            )
        backoff_mass = 1 - sum(self.probability(context, w) for w in frequent)
        return (
            parent_prob
            * backoff_mass
            / (1 - sum(self.probability(context[1:], w) for w in frequent))
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*step)) for step in self._steps(text))

    def base_score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability((), word)) for _, word in self._steps(text)
        )

    def _steps(self, text: str | None) -> list[tuple[tuple, str | None]]:
        tokens = [END, *lowercase_words(text), END]
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(i - self.depth, 0) : i]), tokens[i]) for i in positions
        ]

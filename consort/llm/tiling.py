"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from consort.llm.words import KarpRabin


class Tile(NamedTuple):
    """A contiguous token span shared by a benchmark item and a document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.marked = np.zeros(tokens.size, bool)
        self._hashes = KarpRabin(tokens)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows with no marked tokens."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(prefix_sums[length:] == prefix_sums[:-length])
        return starts, self._hashes.windows(starts, length)

    def is_taken(self, start: int, length: int) -> bool:
        """Return whether the window overlaps a tile.

        Existing tiles are at least as long as the window, so checking its endpoints is enough.
        """
        return self.marked[start] or self.marked[start + length - 1]


def greedy_tiles(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest unmarked match until none of at least ``min_match`` tokens remains.

    Ties are broken by the earliest position in the item, then in the document.
    """
    item = _TokenSequence(item_tokens)
    doc = _TokenSequence(doc_tokens)

    def has_no_match(length: int) -> bool:
        return next(_matches(item, doc, length), None) is None

    tiles: list[Tile] = []
    n_unmarked = length = min(item_tokens.size, doc_tokens.size)
    while length >= min_match:
        for tile in _matches(item, doc, length):
            item.marked[tile.item_start : tile.item_start + length] = True
            doc.marked[tile.doc_start : tile.doc_start + length] = True
            tiles.append(tile)
            n_unmarked -= length
        candidate_lengths = range(min_match, min(length, n_unmarked + 1))
        length = min_match - 1 + bisect_left(candidate_lengths, True, key=has_no_match)
    return tiles


def _matches(item: _TokenSequence, doc: _TokenSequence, length: int) -> Iterator[Tile]:
    """Yield a tile pairing each unmarked item window with its first unmarked match in the document."""
    item_starts, item_hashes = item.free_windows(length)
    doc_starts, doc_hashes = doc.free_windows(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    doc_starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        doc_starts_by_hash[window_hash].append(start)

    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        if window_hash not in doc_starts_by_hash or item.is_taken(start, length):
            continue
        candidates = doc_starts_by_hash[window_hash]
        window = item.tokens[start : start + length]
        while candidates and doc.is_taken(candidates[0], length):
            candidates.popleft()
        for doc_pos in candidates:
            if (
                not doc.is_taken(doc_pos, length)
                and (doc.tokens[doc_pos : doc_pos + length] == window).all()
            ):
                yield Tile(start, doc_pos, length)
                break

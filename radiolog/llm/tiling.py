"""Greedy string tiling of two token sequences with Karp-Rabin fingerprints.

Repeatedly takes the longest common run of unmarked tokens as a tile and marks it in both sequences.
Tiles may appear in a different order in each sequence (Wise, "String similarity via greedy string tiling
and running Karp-Rabin matching").
"""

from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from radiolog.llm.arrays import find_sorted_indices, prefix_sums
from radiolog.llm.hashing import RollingHash


class Tile(NamedTuple):
    text_start: int
    item_start: int
    length: int


def greedy_tiles(text: np.ndarray, item: np.ndarray, min_length: int) -> list[Tile]:
    """Return the tiles of two token hash arrays, longest first. Ties break by position in `item`, then `text`."""
    text_side = _Side(text, min_length)
    item_side = _Side(item, min_length)
    text_side.keep_seeds_of(item_side)
    item_side.keep_seeds_of(text_side)

    def has_no_match(length: int) -> bool:
        return set(text_side.free_runs(length)[1]).isdisjoint(
            item_side.free_runs(length)[1]
        )

    tiles: list[Tile] = []
    lengths = range(min_length, min(len(text), len(item)) + 1)
    while lengths and not has_no_match(min_length):
        longest = lengths[bisect_left(lengths, True, key=has_no_match) - 1]
        tiles += _mark_matches(text_side, item_side, longest)
        lengths = range(min_length, longest)
    return tiles


class _Side:
    """One token sequence with its marked tokens and candidate tile start positions."""

    def __init__(self, tokens: np.ndarray, min_length: int):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._fingerprints = RollingHash(tokens)
        self._starts = np.arange(len(tokens) - min_length + 1)
        self._seeds = self._fingerprints.of(self._starts, min_length)

    def keep_seeds_of(self, other: "_Side") -> None:
        is_shared = find_sorted_indices(np.sort(other._seeds), self._seeds) >= 0
        self._starts, self._seeds = self._starts[is_shared], self._seeds[is_shared]

    def free_runs(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start positions and fingerprints of candidate runs of `length` unmarked tokens."""
        starts = self._starts[self._starts + length <= len(self.tokens)]
        n_marked = prefix_sums(self.marked)
        starts = starts[n_marked[starts] == n_marked[starts + length]]
        return starts.tolist(), self._fingerprints.of(starts, length).tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the run is unmarked. Earlier tiles are never shorter, so checking its endpoints suffices."""
        return not (self.marked[start] or self.marked[start + length - 1])


def _mark_matches(text: _Side, item: _Side, length: int) -> Iterator[Tile]:
    starts_by_fingerprint: dict[int, deque[int]] = defaultdict(deque)
    for start, fingerprint in zip(*text.free_runs(length), strict=True):
        starts_by_fingerprint[fingerprint].append(start)

    for item_start, fingerprint in zip(*item.free_runs(length), strict=True):
        item_span = slice(item_start, item_start + length)
        text_starts = starts_by_fingerprint[fingerprint]
        while text_starts and item.is_free(item_start, length):
            start = text_starts.popleft()
            text_span = slice(start, start + length)
            if text.is_free(start, length) and np.array_equal(
                text.tokens[text_span], item.tokens[item_span]
            ):
                text.marked[text_span] = item.marked[item_span] = True
                yield Tile(start, item_start, length)

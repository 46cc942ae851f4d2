"""Compute an anchor hash for each word window using recompression (Jez, 2015).

Each round replaces every run of one symbol, or every left-right symbol pair, with a new symbol.
Symbol ids and left/right assignments come from content hashes, so they are consistent across
tasks without a shared dictionary.

A round may merge a window's boundary symbols with symbols outside it. Excluding them leaves an
interior that is parsed identically wherever the window occurs. The anchor is taken from the
highest level whose interior is still long enough, so equal windows always have equal anchors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ordergate.llm.arrays import run_start_mask, hash_pairs, sizes_to_offsets

# Run compression always trims both ends of an interior, so it is only applied every n-th round.
_RUN_ROUNDS_APART = 6


@dataclass(frozen=True)
class Level:
    """One recompression level.

    `names` holds the symbol hashes and `starts` their word offsets, plus a final end offset.
    Each window's interior is the symbol range [`low`, `high`).
    """

    names: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def with_runs_named(self) -> Level:
        is_start = run_start_mask(self.names)
        bounds = np.append(np.flatnonzero(is_start), len(is_start))
        hashes = self.names[is_start]
        lengths = np.diff(bounds)
        runs = np.flatnonzero(lengths > 1)
        hashes[runs] = hash_pairs(hashes[runs], lengths[runs].view(np.uint64))
        ranks = sizes_to_offsets(is_start)
        low = ranks[np.minimum(self.low + 1, len(is_start))]
        return Level(
            hashes, self.starts[bounds], low, np.maximum(ranks[self.high] - 1, 0)
        )

    def with_pairs_named(self, round_no: int) -> Level:
        is_left = (self.names & (1 << round_no % 64)) != 0
        follows_left = np.append(False, is_left)
        is_right = np.append(~is_left, False)
        is_start = ~(follows_left & is_right)
        right_indices = np.flatnonzero(~is_start)
        hashes = self.names.copy()
        hashes[right_indices - 1] = hash_pairs(
            hashes[right_indices - 1], hashes[right_indices]
        )
        ranks = sizes_to_offsets(is_start)
        low = ranks[self.low + is_right[self.low]]
        high = ranks[self.high - follows_left[self.high]]
        bounds = np.flatnonzero(is_start)
        return Level(hashes[bounds[:-1]], self.starts[bounds], low, high)

    def least_phrases(self, min_words: int, windows: np.ndarray) -> np.ndarray:
        """Return the minimum phrase hash in the interior of each given window.

        A phrase is the shortest symbol sequence from a given start that covers `min_words` words.
        """
        is_start = np.zeros(self.starts[-1] + min_words + 1, bool)
        is_start[self.starts[:-1]] = True
        ranks = sizes_to_offsets(is_start)
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.names))
        phrase_hashes = hash_pairs(
            self.names,
            prefix_sums[ranks[self.starts[:-1] + min_words]] - prefix_sums[:-1],
        )
        first = self.low[windows]
        last = ranks[self.starts[self.high[windows]] - min_words + 1] - 1
        min_hashes = np.minimum(phrase_hashes[first], phrase_hashes[last])
        pending = np.flatnonzero(last - first > 1)
        while len(pending):
            first[pending] += 1
            min_hashes[pending] = np.minimum(
                min_hashes[pending], phrase_hashes[first[pending]]
            )
            pending = pending[last[pending] - first[pending] > 1]
        return min_hashes


def anchors(word_hashes: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor hash of each window. Adjacent windows often share an anchor."""
    min_words = -(-window // 3)
    levels = [
        Level(word_hashes, np.arange(len(word_hashes) + 1), starts, starts + window)
    ]
    for round_no in range(max(2 * window.bit_length() - 5, 0)):
        level = levels[-1]
        is_pair_round = round_no % _RUN_ROUNDS_APART
        levels.append(
            level.with_pairs_named(round_no)
            if is_pair_round
            else level.with_runs_named()
        )
    anchor_hashes = np.zeros(len(starts), np.uint64)
    pending = np.arange(len(starts))
    for level in reversed(levels):
        fits = (
            level.starts[level.high[pending]] - level.starts[level.low[pending]]
            >= min_words
        )
        if fits.any():
            anchor_hashes[pending[fits]] = level.least_phrases(min_words, pending[fits])
            pending = pending[~fits]
    return anchor_hashes


def hash_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent hashes of each full window, computed by prefix doubling."""
    hashes, length = word_hashes, 1
    while 2 * length < window:
        hashes = hash_pairs(hashes[:-length], hashes[length:])
        length = 2 * length
    prefix = hashes[starts]
    suffix = hashes[starts + window - length]
    return hash_pairs(prefix, suffix), hash_pairs(suffix, ~prefix)

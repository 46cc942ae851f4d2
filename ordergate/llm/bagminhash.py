"""Word shingle multisets, BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordergate.llm.arrays import (
    GOLDEN,
    TokenizedTexts,
    run_start_mask,
    hash_pairs,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    hash_uint64,
)

# Arrival times are integer ticks, so that sums do not depend on how points are batched.
_TICKS_PER_UNIT = 2.0**40
_POINTS_PER_STEP = 1 << 16
_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class ShingleBags:
    """The sorted shingle hashes of each text, including duplicates."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleBags:
        """Build shingles of `width` lowercase words. A shorter or empty text yields one shingle."""
        words = TokenizedTexts.of(texts)
        lowercased = TokenizedTexts(
            pc.utf8_lower(words.vocabulary), words.codes, words.offsets
        )
        padded_offsets = sizes_to_offsets(np.maximum(words.counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = lowercased.names()
        hashes = padded
        for shift in range(1, width):
            hashes = hashes[:-1] * GOLDEN + padded[shift:]
        sizes = np.diff(padded_offsets) - width + 1
        bags = cls(
            hash_uint64(hashes[concat_ranges(padded_offsets[:-1], sizes)]),
            sizes_to_offsets(sizes),
        )
        for start, stop in pairwise(bags.offsets.tolist()):
            bags.shingles[start:stop].sort()
        return bags

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        bounds = pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.shingles[start:stop]) for start, stop in bounds
        ]

    def elements(self) -> np.ndarray:
        """Hash each shingle occurrence, turning the bags into sets with the same overlap."""
        _, weights = self._weighted()
        return hash_pairs(self.shingles, concat_ranges(0, weights).view(np.uint64))

    def signatures(self, num_hashes: int) -> np.ndarray:
        """Return one signature per bag. A slot's match probability is the weighted Jaccard index.

        Each unit of a shingle's weight is a Poisson process whose points are assigned to random
        slots, and each slot keeps its minimum arrival time. Units are merged into one process per
        level, of sizes 1, 1, 2, 4, ..., and random bits map each point to a unit, so the cost is
        logarithmic in the weight. A process stops once its time reaches its signature's maximum.
        """
        run_starts, weights = self._weighted()
        level_counts = np.frexp(weights - 1)[1] + 1
        levels = concat_ranges(0, level_counts)
        shingle_idx = np.repeat(np.arange(len(run_starts)), level_counts)
        lower_bounds = (1 << levels) >> 1
        level_sizes = np.maximum(lower_bounds, 1)
        remaining_weights = weights[shingle_idx] - lower_bounds
        seeds = hash_pairs(
            self.shingles[run_starts[shingle_idx]], levels.view(np.uint64)
        )
        bag_idx = offsets_to_row_indices(self.offsets)[run_starts[shingle_idx]]
        elapsed = np.zeros(len(levels), np.int64)

        min_times = np.full((len(self.sizes), num_hashes), np.iinfo(np.int64).max)
        while len(seeds):
            num_points = min(max(_POINTS_PER_STEP // len(seeds), 1), num_hashes)
            states = (
                seeds + np.arange(1, num_points + 1, dtype=np.uint64)[:, None] * GOLDEN
            )
            bits = hash_uint64(states)
            uniform = ((bits >> 11).view(np.int64) + 0.5) * 2.0**-53
            times = (np.log(uniform) * (-_TICKS_PER_UNIT / level_sizes)).astype(
                np.int64
            )
            for row in times:
                row += elapsed
                elapsed = row
            point_hashes = (hash_uint64(bits) >> 1).view(np.int64)
            slots = bag_idx * num_hashes + ((point_hashes >> 32) * num_hashes >> 31)
            accepted = (point_hashes & (level_sizes - 1)) < remaining_weights
            np.minimum.at(min_times.ravel(), slots[accepted], times[accepted])
            active = np.flatnonzero(elapsed < min_times.max(axis=1)[bag_idx])
            seeds = states[-1, active]
            elapsed = elapsed[active]
            bag_idx = bag_idx[active]
            level_sizes = level_sizes[active]
            remaining_weights = remaining_weights[active]
        return min_times

    def _weighted(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of each distinct shingle in each bag."""
        is_run_start = run_start_mask(self.shingles)
        is_run_start[self.offsets[:-1]] = True
        run_starts = np.flatnonzero(is_run_start)
        return run_starts, np.diff(run_starts, append=len(is_run_start))


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH hash per bag and band, combining the band index and its signature values."""
    hashes = np.arange(num_bands, dtype=np.uint64)
    for values in np.split(
        signatures.view(np.uint64), signatures.shape[1] // num_bands, axis=1
    ):
        hashes = hash_pairs(hashes, values)
    return hashes.view(np.int64)


def weighted_jaccard(
    elements: np.ndarray, sizes: np.ndarray, query_indices: np.ndarray
) -> np.ndarray:
    """Return the exact weighted Jaccard similarity of the bags at `query_indices` to all bags."""
    columns = pa.array(elements).dictionary_encode().indices.to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    is_query = np.zeros(len(sizes), bool)
    is_query[query_indices] = True
    is_shared = (np.bincount(columns) > 1) & (np.bincount(columns, is_query[rows]) > 0)
    rows = rows[is_shared[columns]]
    columns = np.cumsum(is_shared)[columns[is_shared[columns]]] - 1
    intersection = np.zeros((len(query_indices), len(sizes)))
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _MATRIX_COLUMNS):
        in_block = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sizes), min(num_shared - start, _MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersection += incidence[query_indices] @ incidence.T
    return intersection / (sizes[query_indices, None] + sizes - intersection)

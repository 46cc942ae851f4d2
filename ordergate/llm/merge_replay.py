"""A byte-level BPE vocabulary stored as ranked merges, with vectorized encoding of word batches."""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

from ordergate.llm.arrays import run_start_mask, find_in_sorted, sizes_to_offsets

_NONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes (a ragged array by rank), a byte-to-token table, and merges sorted by pair."""

    spelling: np.ndarray
    offsets: np.ndarray
    byte_tokens: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def from_rank_file(cls, path: str) -> Vocabulary:
        """Load a driver-local file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping.

        Raises ValueError unless every byte is a token and all others merge two earlier tokens.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        merges = sorted(
            (_final_merge_pair(token, ranks), ranks[token])
            for token in ranks
            if token[1:]
        )
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        return cls(
            np.frombuffer(b"".join(tokens), np.uint8),
            sizes_to_offsets(np.array([len(token) for token in tokens])),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            np.array([pair for pair, _ in merges], np.int64),
            np.array([*(rank for _, rank in merges), _NONE], np.int32),
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id (also its merge rank), or -1 if it has no merge."""
        return self.ranks[
            find_in_sorted(self.pairs, left.astype(np.int64) << 32 | right)
        ]


def apply_merges(
    vocabulary: Vocabulary, words: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `words` and return a ragged array as (token ids, offsets).

    All words share one linked list, separated by sentinels. An inverted index maps the rank of each
    mergeable pair to its positions. Merges are applied in rank order, each at all its positions at
    once, and only the adjacent pairs are reindexed.

    Most pairs are invalidated by an earlier merge, so the index only holds ranks below a limit.
    Whenever it is empty, it is refilled with the remaining pairs in the next range of ranks.
    """
    offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
    word_bytes = np.frombuffer(b"".join(words), np.uint8)
    tokens = np.insert(vocabulary.byte_tokens[word_bytes], offsets, _NONE)
    sentinels = offsets + np.arange(len(offsets))
    next_pos = np.arange(1, len(tokens) + 1, dtype=np.int32)
    prev_pos = next_pos - 2
    pair_ranks = vocabulary.merged(tokens, np.roll(tokens, -1))
    # Viewed as unsigned, the -1 of unmergeable pairs exceeds every rank limit.
    unsigned_ranks = pair_ranks.view(np.uint32)
    index: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray) -> None:
        if not len(positions):
            return
        entries = np.sort(pair_ranks[positions].astype(np.int64) << 32 | positions)
        positions = entries & 0xFFFFFFFF
        ranks = entries >> 32
        run_starts = np.flatnonzero(run_start_mask(ranks))
        bounds = pairwise([*run_starts.tolist(), len(positions)])
        for rank, (start, stop) in zip(ranks[run_starts].tolist(), bounds):
            if rank not in index:
                index[rank] = []
                heapq.heappush(rank_heap, rank)
            index[rank].append(positions[start:stop])

    def merge(rank: int, rank_limit: int) -> None:
        positions = np.concatenate(index.pop(rank))
        # Lazy deletion: drop entries that an earlier merge invalidated.
        positions = positions[pair_ranks[positions] == rank]
        if not len(positions):
            return
        if tokens[positions[0]] == tokens[next_pos[positions[0]]]:
            positions = _select_non_overlapping(np.sort(positions), next_pos)
        removed = next_pos[positions]
        next_pos[positions] = right = next_pos[removed]
        prev_pos[right] = positions
        tokens[positions], tokens[removed], pair_ranks[removed] = rank, _NONE, _NONE
        left = prev_pos[positions]
        affected = np.concatenate([left[tokens[left] != rank], positions])
        pair_ranks[affected] = vocabulary.merged(
            tokens[affected], tokens[next_pos[affected]]
        )
        index_pairs(affected[unsigned_ranks[affected] < rank_limit])

    while (min_rank := int(unsigned_ranks.min())) < len(vocabulary.offsets):
        rank_limit = min_rank + min_rank // 8 + 1
        index_pairs(np.flatnonzero(unsigned_ranks < rank_limit))
        while rank_heap:
            merge(heapq.heappop(rank_heap), rank_limit)
    is_token = tokens != _NONE
    return tokens[is_token], np.cumsum(is_token, dtype=np.int32)[sentinels].astype(
        np.int64
    )


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Select every other pair in each run of identical tokens, since adjacent pairs overlap."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]


def _final_merge_pair(token: bytes, ranks: dict[bytes, int]) -> int:
    """Apply earlier merges to `token` and return the remaining pair packed into one integer key."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if min(pair_ranks) >= token_rank:
            raise ValueError(f"Token {token_rank} is not a merge of two earlier tokens")
        pos = pair_ranks.index(min(pair_ranks))
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]] << 32 | ranks[parts[1]]

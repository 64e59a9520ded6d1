"""Vectorized byte-pair merging for batches of pre-tokens, with forced-boundary splitting.

A merge can join two adjacent bytes only if they are also adjacent in some vocabulary token. Any other
byte pair is a guaranteed token boundary, so each pre-token splits into fragments that are merged
independently and whose token ids are then concatenated.
"""

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from invoice_chaser.llm.arrays import flatten_bytes, lengths_to_offsets

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {code: code for code in _PRINTABLE_BYTES} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)

# Each sweep scans an entire fragment to apply one merge rule. Ordinary words finish within this limit.
MAX_SWEEPS = 64


def spelled_bytes(spelling: str) -> bytes:
    """Convert a string in the byte-level alphabet to raw bytes."""
    return spelling.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class MergeTable:
    """A byte-level BPE vocabulary and its ranked merges. `word_suffix` marks the last token of a pre-token."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str,
    ):
        alphabet = [
            chr(code)
            for code in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in alphabet])
        self._final_ids = np.array(
            [vocabulary[char + word_suffix] for char in alphabet]
        )

        merge_rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in merges
        ]
        left_ids, right_ids, self._merged_ids = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        token_ranks = np.full(max(vocabulary.values()) + 1, -1)
        np.maximum.at(token_ranks, self._merged_ids, np.arange(len(merges)))
        if (
            np.maximum(token_ranks[left_ids], token_ranks[right_ids])
            >= np.arange(len(merges))
        ).any():
            raise ValueError(
                "a merge ranks before one that makes its parts, which training never gives"
            )

        self._joinable = np.zeros((256, 256), bool)
        tokens = [
            spelled_bytes(left + right.removesuffix(word_suffix))
            for left, right in merges
        ]
        data, offsets = flatten_bytes(pa.array(tokens, pa.large_binary()))
        pair_starts = np.delete(np.arange(len(data)), offsets[1:] - 1)
        self._joinable[data[pair_starts], data[pair_starts + 1]] = True

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that are always followed by a token boundary."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[:-1] = ~self._joinable[data[:-1], data[1:]]
        return is_boundary

    def encode(self, pre_tokens: pa.Array) -> pa.LargeListArray:
        """Encode each pre-token as token ids. Pre-tokens must be non-empty byte strings."""
        data, offsets = flatten_bytes(pre_tokens)
        last_indices = offsets[1:] - 1
        ids = self._inner_ids[data]
        ends_fragment = self.forced_cuts(data)
        ids[last_indices], ends_fragment[last_indices] = (
            self._final_ids[data[last_indices]],
            True,
        )
        ids_by_position = self._merge_fragments(ids, ends_fragment)
        is_token = ids_by_position >= 0
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], ids_by_position[is_token]
        )

    def _merge_fragments(
        self, ids: np.ndarray, ends_fragment: np.ndarray
    ) -> np.ndarray:
        """Fully merge each fragment in rank order. Return each token's id at its first byte and -1 elsewhere."""
        no_merge_rank = len(self._pairs)
        positions = np.arange(len(ids))
        result = np.full(len(ids), -1, np.int32)
        for _ in range(MAX_SWEEPS):
            if not len(ids):
                break
            ranks = self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ranks[(ranks < 0) | ends_fragment] = no_merge_rank
            offsets = np.append(0, np.flatnonzero(ends_fragment) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks < no_merge_rank
            finished = np.flatnonzero(~is_active)
            result[positions[finished]] = ids[finished]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            ids[pair_starts], ends_fragment[pair_starts] = (
                self._merged_ids[ranks[pair_starts]],
                ends_fragment[pair_starts + 1],
            )
            is_active[pair_starts + 1] = False
            remaining = np.flatnonzero(is_active)
            ids = ids[remaining]
            ends_fragment = ends_fragment[remaining]
            positions = positions[remaining]
        for start, end in pairwise(np.append(0, np.flatnonzero(ends_fragment) + 1)):
            result[positions[start:end]] = self._merge_long_fragment(
                ids[start:end].tolist()
            )
        return result

    def _merge_long_fragment(self, fragment: list[int]) -> list[int]:
        """Finish merging a fragment using a heap. Return each token's id at its start position and -1 elsewhere."""
        # Tokens form a circular doubly linked list, closed by a -1 sentinel that never merges.
        ids = [*fragment, -1]
        ranks = self._ranks
        heap = []
        prev_index = list(range(-1, len(fragment)))
        next_index = [*range(1, len(ids)), 0]

        def get_pair_rank(left: int) -> int | None:
            return ranks.get(ids[left] << 32 | ids[next_index[left]])

        def push_pair(left: int) -> None:
            if (rank := get_pair_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(len(fragment)):
            push_pair(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_index[left]
                ids[left], ids[right] = int(self._merged_ids[rank]), -1
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_pair(prev_index[left])
                push_pair(left)
        return ids[:-1]

    @cached_property
    def _ranks(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), starting with the leftmost."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) & 1 == 0]

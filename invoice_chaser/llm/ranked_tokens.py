"""Byte-level BPE vocabulary in which a token's id is its merge rank, as in `tiktoken` rank files.

A piece that is already in the vocabulary is encoded as one token. Any other piece is split into bytes, and
the adjacent pair with the lowest merge rank is merged repeatedly (leftmost on ties) until no merge applies.
"""

import base64
import heapq
import os
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from invoice_chaser.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets

# Token ids are packed into binary values, the format that training jobs read.
ID_TYPE = np.dtype("<u4")

# Pieces up to this length use the vectorized matrix merge, whose cost is quadratic in piece length.
MAX_MATRIX_WIDTH = 64

# Longer pieces are merged in windows of this many bytes, each overlapping the previous one by a few tokens.
WINDOW_BYTES = 4096
WINDOW_OVERLAP_TOKENS = 8

_NO_TOKEN = np.iinfo(np.int32).max


class RankedTokens:
    """Encodes pre-tokenized text into packed token ids and decodes them back into bytes."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "every single byte must be a token, and no two tokens may share a rank"
            )
        self._ranks = dict(ranks)
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 2)],
            pa.large_binary(),
        )
        self._lengths = pc.binary_length(self._tokens).to_numpy()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._joined_ids = np.array([*merges.values(), _NO_TOKEN], np.int32)

    @classmethod
    def read(cls, file_name: str, directory: str | None = None) -> "RankedTokens":
        """Load a rank file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in (line.split() for line in lines if line)
            }
        )

    def encode(
        self, data: np.ndarray, is_piece_start: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Encode the texts delimited by `offsets` in `data` as packed ids. `is_piece_start` marks piece boundaries."""
        piece_offsets = np.append(np.flatnonzero(is_piece_start), len(data))
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._encode_pieces(pieces.dictionary).take(pieces.indices)
        )
        return to_binary_array(ids, id_offsets[np.searchsorted(piece_offsets, offsets)])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each non-null value of packed ids into its concatenated token bytes. Unknown ids are skipped."""
        raw, offsets = flatten_bytes(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError(
                f"packed ids must come in whole groups of {ID_TYPE.itemsize} bytes"
            )
        data, token_offsets = flatten_bytes(
            self._tokens.take(np.minimum(raw.view(ID_TYPE), len(self._tokens) - 1))
        )
        return to_binary_array(data, token_offsets[offsets // ID_TYPE.itemsize])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each non-empty piece as packed ids, staging them in a buffer at the piece's byte offset."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        id_buffer = np.full(len(data), _NO_TOKEN, np.int32)
        id_buffer[starts] = pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN)
        needs_merge = id_buffer[starts] == _NO_TOKEN
        is_short = lengths <= MAX_MATRIX_WIDTH
        self._merge_short(
            data,
            starts[needs_merge & is_short],
            lengths[needs_merge & is_short],
            id_buffer,
        )
        for start, length in zip(
            starts[needs_merge & ~is_short],
            lengths[needs_merge & ~is_short],
            strict=True,
        ):
            ids = self._merge_long(data[start : start + length].tobytes())
            id_buffer[start : start + len(ids)] = ids
        is_token = id_buffer != _NO_TOKEN
        return to_binary_array(
            id_buffer[is_token].astype(ID_TYPE), lengths_to_offsets(is_token)[offsets]
        )

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._joined_ids[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_short(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        id_buffer: np.ndarray,
    ) -> None:
        """Run BPE on a matrix with one piece per row. Each merge drops a column, then pieces of that width are added."""
        max_width = lengths.max(initial=0)
        offsets, ids, pair_ranks = (
            starts[:0],
            np.empty((0, max_width), np.int32),
            np.empty((0, max_width), np.int32),
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_offsets = starts[lengths == width]
            byte_ids = self._byte_ids[data[new_offsets[:, None] + columns]]
            offsets, ids = np.append(offsets, new_offsets), np.vstack([ids, byte_ids])
            pair_ranks = np.vstack(
                [pair_ranks, self._joined(byte_ids, np.roll(byte_ids, -1, axis=1))]
            )
            pair_ranks[:, -1] = _NO_TOKEN

            left = pair_ranks.argmin(axis=1)
            merged = pair_ranks[np.arange(len(left)), left]
            can_merge = merged != _NO_TOKEN
            id_buffer[offsets[~can_merge, None] + columns] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (columns != left[:, None] + 1)
            offsets, left, merged, rows = (
                offsets[can_merge],
                left[can_merge],
                merged[can_merge],
                np.arange(can_merge.sum()),
            )
            ids, pair_ranks = (
                values[keep_mask].reshape(len(rows), width - 1)
                for values in (ids, pair_ranks)
            )
            ids[rows, left] = merged
            pair_ranks[rows, left - 1] = self._joined(ids[rows, left - 1], merged)
            pair_ranks[rows, left] = self._joined(
                merged, ids[rows, np.minimum(left + 1, width - 2)]
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Run BPE on a piece of any length, using overlapping windows to keep the heap small.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. A window that starts
        at a trailing token and reproduces it therefore extends the encoding. Otherwise, retry with a larger overlap.
        """
        cached_merge = lru_cache(8)(self._merge_window)
        ids = []
        position = 0
        overlap = WINDOW_OVERLAP_TOKENS
        while position < len(piece):
            overlap_ids = ids[-overlap:]
            start = position - int(self._lengths[overlap_ids].sum())
            end = position + max(WINDOW_BYTES, position - start)
            window_ids = cached_merge(piece[start:end])
            if start and window_ids[0] != overlap_ids[0]:
                overlap *= 2
            else:
                ids[-overlap:], position, overlap = (
                    window_ids,
                    end,
                    WINDOW_OVERLAP_TOKENS,
                )
        return ids

    def _merge_window(self, piece: bytes) -> list[int]:
        """Run BPE on one window using a min-heap of candidate merges. Tokens are tracked by start and end offset."""
        end_of = list(range(1, len(piece) + 2))
        start_of = list(range(-1, len(piece)))
        heap = []

        def push_candidate(start: int, end: int) -> None:
            if (
                start >= 0
                and end <= len(piece)
                and (rank := self._ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = end_of[start]
            if middle and end_of[middle] == end:
                end_of[start], end_of[middle], start_of[end] = end, 0, start
                push_candidate(start_of[start], end)
                push_candidate(start, end_of[end])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(end_of[:-1])
            if end
        ]

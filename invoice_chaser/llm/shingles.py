"""Word shingle sets, MinHash signatures and exact intersection sizes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from invoice_chaser.llm.arrays import (
    offsets_to_parent_indices,
    mark_run_starts,
    mix_hashes,
    split_words,
)

_CELLS_PER_BATCH = 1 << 20


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields one shingle of all its words, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so that short texts still produce a full shingle.
    padding = shingle_size - 1
    padded = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(words.codes)) + padding * offsets_to_parent_indices(words.offsets)
    ] = word_hashes[words.codes]
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(shingle_size):
        shingles = mix_hashes(shingles + padded[offset : offset + len(shingles)])

    shingle_sets = []
    for text_index, n_words in enumerate(np.diff(words.offsets).tolist()):
        start = words.offsets[text_index] + padding * text_index
        text_shingles = np.sort(
            shingles[start : start + max(n_words - padding, min(n_words, 1))]
        )
        shingle_sets.append(text_shingles[mark_run_starts(text_shingles)])
    return shingle_sets


def compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the low 32 bits of the minimum-hash shingle for each odd 32-bit multiplier, or zeros for an empty set."""
    if not len(shingles):
        return np.zeros(len(multipliers), np.int32)
    high_bits = (shingles >> np.uint64(32)).astype(np.uint32)
    batch_size = max(1, _CELLS_PER_BATCH // len(shingles))
    min_indices = [
        (multipliers[start : start + batch_size, None] * high_bits).argmin(axis=1)
        for start in range(0, len(multipliers), batch_size)
    ]
    return shingles[np.concatenate(min_indices)].astype(np.int32)


def compute_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_indices = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    is_run_start = mark_run_starts(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    batch_size = max(1, _CELLS_PER_BATCH // len(sets))
    for start in range(0, n_columns, batch_size):
        batch_slice = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros(
            (len(sets), min(batch_size, n_columns - start)), np.float32
        )
        incidence[set_indices[batch_slice], columns[batch_slice] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes

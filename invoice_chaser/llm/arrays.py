"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the standard multiplier for 64-bit hash mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. The words of text i are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on runs of space, tab, line feed, vertical tab, form feed and carriage return."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def iter_batch_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive items totalling at most `limit` elements. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective, non-linear mixing function to unsigned 64-bit values."""
    mixed = hashes * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed *= _HASH_MULTIPLIER
    return mixed


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of `values`, split at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array without nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_padded_matrix(lists: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert numeric lists to matrix rows, right-padding shorter lists with zeros."""
    values, offsets = flatten_lists(lists)
    lengths = np.diff(offsets)
    width = lengths.max(initial=min_width)
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges (left[i], right[i])."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((ancestors := roots[roots]) != roots).any():
            roots = ancestors
        left, right = roots[left], roots[right]
    return roots


def reduce_to_star_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce row pairs to one edge per non-root id, pointing to the smallest id in its connected component."""
    ids, nodes = np.unique(ids, return_inverse=True)
    roots = ids[label_components(len(ids), nodes[left], nodes[right])]
    return ids[roots != ids], roots[roots != ids]

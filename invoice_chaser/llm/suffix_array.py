"""Suffix array construction by induced sorting (SA-IS), and permuted longest-common-prefix (PLCP) arrays.

SA-IS follows Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
Construction" (2011). PLCP follows Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-
Prefix Array" (2009). A suffix is *S-type* if it sorts before the next suffix and *L-type* otherwise.
An S-type suffix preceded by an L-type one is *LMS* (leftmost S-type). Both induction passes process
filled slots in blocks, so the per-suffix work is vectorized in NumPy.
"""

import numpy as np

from invoice_chaser.llm.arrays import lengths_to_offsets, mark_run_starts

_PENDING = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    symbols = np.append(data.astype(np.int16) + 1, np.int16(0))
    return _sort_suffixes(symbols)[1:]


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, for each position, the common prefix length of its suffix and the preceding one in the suffix array.

    If both suffixes are preceded by the same byte, the value is reducible: one less than at the previous
    position. Only irreducible values are computed by direct comparison, eight bytes at a time.
    """
    size = len(data)
    previous = np.full(size, size, np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        data[:-1] == data.take(previous[:-1], mode="clip")
    )

    padded = np.append(data, np.zeros(8, np.uint8))
    words = np.ndarray(size + 1, "<u8", padded, strides=(1,))
    starts = np.flatnonzero(~is_reducible)
    match_ends, offset = np.zeros(size, np.int64), 0
    while len(starts):
        positions = starts + offset
        previous_positions = previous[starts] + offset
        diff_bits = words[positions] ^ words[previous_positions]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        match_lengths = np.minimum(
            equal_bytes, size - np.maximum(positions, previous_positions)
        )
        match_ends[starts] = positions + match_lengths
        starts = starts[match_lengths == 8]
        offset = offset + 8
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    alphabet_size = int(symbols.max()) + 1
    if alphabet_size >= len(symbols) and np.bincount(symbols).max() == 1:
        return np.argsort(symbols)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))

    # Each symbol's bucket has an L-type sub-bucket followed by an S-type sub-bucket.
    sub_bucket_sizes = np.bincount(
        2 * symbols.astype(np.intp) + is_s_type, minlength=2 * alphabet_size
    )

    # Inducing from the LMS suffixes in any order sorts the LMS substrings.
    induced_order = lms_indices.take(
        _induced_sort(symbols, is_s_type, sub_bucket_sizes, lms_positions)
    )
    reduced_string = _rank_lms_substrings(
        symbols, lms_positions, induced_order.compress(induced_order >= 0)
    )
    return _induced_sort(
        symbols,
        is_s_type,
        sub_bucket_sizes,
        lms_positions.take(_sort_suffixes(reduced_string)),
    )


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The type of a run of equal symbols depends on the symbol after it."""
    run_starts = np.flatnonzero(mark_run_starts(symbols))
    is_s_type_run = np.append(symbols[run_starts[:-1]] < symbols[run_starts[1:]], True)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(symbols)))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring, given their sorted order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new_rank = mark_run_starts(lengths)
    tied_indices = np.flatnonzero(~is_new_rank)
    offset = 0
    while len(tied_indices):
        differs = symbols[offset:].take(starts.take(tied_indices)) != symbols[
            offset:
        ].take(starts.take(tied_indices - 1))
        is_new_rank[tied_indices.compress(differs)] = True
        offset += 1
        tied_indices = tied_indices.compress(
            ~differs & (lengths.take(tied_indices) > offset)
        )
    ranks = np.cumsum(is_new_rank) - 1
    reduced_string = np.empty(len(order), np.min_scalar_type(ranks[-1]))
    reduced_string[order] = ranks
    return reduced_string


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    sub_bucket_sizes: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Place the LMS suffixes, then induce L-type suffixes left to right and S-type suffixes right to left."""
    sub_bucket_offsets = lengths_to_offsets(sub_bucket_sizes)
    is_s_type_slot = np.repeat(
        np.arange(len(sub_bucket_sizes)) & 1 == 1, sub_bucket_sizes
    )

    # Slots that the first pass leaves unfilled hold suffix 0, which has no predecessor to induce.
    slots = np.where(is_s_type_slot, np.int32(0), _PENDING)
    _Buckets(slots, sub_bucket_offsets[1::2], symbols).append(lms_positions)
    _Buckets(slots, sub_bucket_offsets[:-1:2], symbols).scan(~is_s_type)
    np.putmask(slots[1:], is_s_type_slot[1:], _PENDING)
    reversed_slots = slots[::-1].copy()
    _Buckets(reversed_slots, len(slots) - sub_bucket_offsets[2::2], symbols).scan(
        is_s_type
    )
    return reversed_slots[::-1]


class _Buckets:
    """Suffix array slots partitioned into one bucket per symbol, each filled from its offset in `heads`."""

    def __init__(self, slots: np.ndarray, heads: np.ndarray, symbols: np.ndarray):
        self._slots = slots
        self._heads = heads.copy()
        self._symbols = symbols

    def scan(self, is_target_type: np.ndarray) -> None:
        """Scan the slots in order, appending each suffix's predecessor if it has the target type."""
        should_induce = np.append(False, is_target_type[:-1])
        position, block_size = 0, 256
        while position < len(self._slots):
            block = self._slots[position : position + block_size]
            if block[first_pending := block.argmin()] == _PENDING:
                block = block[:first_pending]
            block = block.astype(np.intp)
            self.append(block.compress(should_induce[block]) - 1)
            position = position + len(block)
            block_size = 256 + 2 * len(block)

    def append(self, suffixes: np.ndarray) -> None:
        """Append each suffix to the bucket for its first symbol, preserving input order."""
        if not len(suffixes):
            return
        symbols = self._symbols[suffixes]
        order = symbols.argsort(kind="stable")
        symbols = symbols[order]
        is_boundary = np.empty(len(order) + 1, bool)
        is_boundary[0] = is_boundary[-1] = True
        np.not_equal(symbols[1:], symbols[:-1], out=is_boundary[1:-1])
        (boundaries,) = is_boundary.nonzero()
        buckets = symbols.take(boundaries[:-1]).astype(np.intp)
        counts = boundaries[1:] - boundaries[:-1]
        heads = self._heads.take(buckets)
        self._slots[
            (heads - boundaries[:-1]).repeat(counts) + np.arange(len(order))
        ] = suffixes.take(order)
        self._heads[buckets] = heads + counts

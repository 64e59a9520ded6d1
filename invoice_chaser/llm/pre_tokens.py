"""Pre-tokenization of UTF-8 text, either whole or in overlapping chunks.

The result is a boundary mask that marks the first byte of each pre-token. The pattern has no
lookbehind, so two masks that share a boundary are identical from there on. Each chunk can therefore
be split without the preceding text: its first pre-tokens may be wrong, but it is correct from the
first boundary it shares with the previous chunk.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import tiktoken

# The pre-tokenization regex for byte-level rank files, and the contraction suffixes it splits off.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

# Detecting a pre-token boundary needs at most two characters of lookahead, including the current one.
LOOKAHEAD_BYTES = 8

_OTHER, _LETTER, _NUMBER, _WHITE_SPACE = range(4)


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using `tiktoken`'s tables because Unicode versions add new letters."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    characters = code_points.tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _WHITE_SPACE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(
            pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_to_code_points(bytes(matcher.encode_ordinary(characters)))] = (
            char_class
        )
    return classes


def _to_code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode().encode("utf-32-le"), "<u4")


def _next_char_boundary(data: np.ndarray, offset: int) -> int:
    """Return the first UTF-8 character boundary at or after `offset`, capped at the end of `data`."""
    while offset < len(data) and data[offset] & 0xC0 == 0x80:
        offset += 1
    return min(offset, len(data))


def iter_chunk_bounds(
    data: np.ndarray, size: int, overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) offsets of chunks that begin every `size` bytes and overlap the next by `overlap` bytes."""
    for start in range(0, max(len(data) - overlap, 1), size):
        yield _next_char_boundary(data, start), _next_char_boundary(
            data, start + size + overlap
        )


class PreTokenizer:
    """Vectorized matcher for `PATTERN` that splits a batch of texts using the classes of adjacent characters."""

    def __init__(self, classes: np.ndarray):
        """Store the `character_classes` lookup table, which is serialized to the tasks with this instance."""
        self._classes = classes

    def split(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the boundary mask for the texts in `data`, delimited by the byte `offsets`."""
        is_text_start = np.zeros(len(data) + 1, bool)
        is_char_start = data & 0xC0 != 0x80
        is_text_start[offsets] = True
        is_first_char = np.append(is_text_start[:-1][is_char_start], True)
        code_points = _to_code_points(data.tobytes())
        classes = self._classes[code_points]

        starts = is_first_char.copy()
        starts[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run. It prefixes the next pre-token only if it is a space.
        is_whitespace = classes == _WHITE_SPACE
        is_whitespace_end = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_first_char[1:-1]
        )
        starts[:-2] |= is_whitespace_end
        starts[1:-1] &= ~(is_whitespace_end & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTION_SUFFIXES:
            positions = apostrophes
            for step, letter in enumerate(suffix, 1):
                positions = positions[~is_first_char[positions + step]]
                positions = positions[code_points[positions + step] == ord(letter)]
            starts[positions + 1], starts[positions + len(suffix) + 1] = False, True

        mask = np.zeros(len(data), bool)
        mask[is_char_start] = starts[:-1]
        return mask

    def stitch(
        self, data: np.ndarray, chunks: Iterable[tuple[int, np.ndarray]]
    ) -> np.ndarray:
        """Merge ordered (start offset, boundary mask) chunks into the boundary mask for one text.

        If a pre-token spans an entire overlap, the chunks share no boundary. The text is then split again
        from that pre-token, doubling the window each time to keep the total work linear.
        """
        mask = np.zeros(len(data), bool)
        sync_point = 0
        processed_end = 0
        for start, chunk_mask in chunks:
            end = start + len(chunk_mask)
            stable_end = max(processed_end - LOOKAHEAD_BYTES, sync_point + 1)
            if end <= processed_end:
                continue
            mask[sync_point] = True
            shared_boundaries = np.flatnonzero(
                mask[start:stable_end] & chunk_mask[: max(stable_end - start, 0)]
            )
            if len(shared_boundaries):
                sync_point = start + int(shared_boundaries[0])
                mask[sync_point:end] = chunk_mask[sync_point - start :]
            else:
                sync_point += int(np.flatnonzero(mask[sync_point:stable_end])[-1])
                end = _next_char_boundary(
                    data, max(end, 2 * processed_end - sync_point)
                )
                mask[sync_point:end] = self.split(
                    data[sync_point:end], np.array([0, end - sync_point])
                )
            processed_end = end
        return mask

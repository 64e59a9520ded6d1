"""Pack documents into training sequences, ordered along a space-filling curve.

Each document's bag of hashed token ids is projected to a few dimensions and mapped to a Hilbert
curve key. Sorting by that key places similar documents next to each other. They are then concatenated
and split into fixed-length sequences, so only the last sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    concat_ws,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from invoice_chaser.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    offsets_to_parent_indices,
)
from invoice_chaser.llm.bpe import Codec
from invoice_chaser.llm.frames import (
    Workspace,
    compute_global_offsets,
    select_id_and_text,
)
from invoice_chaser.llm.tasks import (
    Columns,
    slice_batches_by_bytes,
    map_partitions,
    map_texts,
)

HASH_BUCKETS = 256
DIMENSIONS = 4
BITS_PER_DIMENSION = 15


def pack(
    docs: DataFrame,
    codec: Codec,
    *,
    end_id: int,
    sequence_tokens: int = 4096,
    seed: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id` and pack into sequences, returning one row per document piece.

    Each piece has its `doc_id`, the document's total `doc_tokens`, its `start` and `length` in the document, its
    `ids` as little-endian unsigned 32-bit integers, its `sequence_id` and its `offset` in that sequence.

    A null or empty text yields only the end id, and a long text spans several sequences. Every row is
    packed, including duplicates and rows with a null id. Documents with the same key are ordered by id.
    """
    if sequence_tokens < 1 or not 0 <= end_id < 1 << 32:
        raise ValueError(
            "a sequence must hold a token, and the end id must fit 32 bits"
        )
    storage_dtype = np.dtype("<u2" if max(codec.n_ids - 1, end_id) < 1 << 16 else "<u4")
    rng = np.random.default_rng(seed)
    token_buckets = rng.integers(HASH_BUCKETS, size=codec.n_ids, dtype=np.int16)
    projection = rng.standard_normal((HASH_BUCKETS, DIMENSIONS))

    def tokenize(texts: pa.Array) -> Columns:
        ids, offsets = flatten_lists(codec.encode(texts))
        bucket_counts = np.bincount(
            offsets_to_parent_indices(offsets) * HASH_BUCKETS + token_buckets[ids],
            minlength=len(texts) * HASH_BUCKETS,
        )
        keys = compute_hilbert_keys(
            _project_to_grid(bucket_counts.reshape(-1, HASH_BUCKETS), projection),
            BITS_PER_DIMENSION,
        )
        terminated_ids = np.insert(ids.astype(storage_dtype), offsets[1:], end_id)
        return (
            keys,
            np.diff(offsets) + 1,
            to_binary_array(terminated_ids, offsets + np.arange(len(offsets))),
        )

    def split_into_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, "ids"):
            yield _pieces(batch, storage_dtype, sequence_tokens)

    # Sort only keys and sizes. The token ids are stored once and joined to their positions afterwards.
    workspace = Workspace(docs.sparkSession)
    texts = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    tokens = map_texts(texts, tokenize, "key long, doc_tokens long, ids binary")
    tokens = workspace.keep(tokens.withColumn("row", monotonically_increasing_id()))
    sort_cols = ["key", "doc_id", "text_hash", "row"]
    positions = compute_global_offsets(
        tokens.drop("ids"), sort_cols, "row", col("doc_tokens"), workspace
    )
    with_positions = tokens.join(positions.hint("merge"), "row").select(
        "doc_id", "position", "ids"
    )
    schema = "doc_id long, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"
    return map_partitions(with_positions, split_into_pieces, schema)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_tokens: int = 4096
) -> DataFrame:
    """Concatenate the pieces from `pack` into rows of `sequence_id`, `n_tokens` and `ids` in the same encoding.

    A short sequence is padded with `pad_id`, unless its length is a power of two.
    """
    sorted_parts = sort_array(
        collect_list(struct("offset", F.hex("ids").alias("digits")))
    )["digits"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts.alias("parts")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_tokens - col("n_tokens"))
        .cast("int")
    )
    padding = repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length)
    return sequences.select(
        "sequence_id", "n_tokens", unhex(concat_ws("", "parts", padding)).alias("ids")
    )


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of `bits`-bit coordinates.

    The transform is from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = axis >> level & 1 == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask

    # Interleaving the axes' bits gives the key in Gray code.
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _project_to_grid(bucket_counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project the square roots of the relative bucket frequencies (a unit vector) and quantize to grid coordinates."""
    unit_vectors = np.sqrt(
        bucket_counts / np.maximum(bucket_counts.sum(axis=1, keepdims=True), 1)
    )
    return (
        (1 + np.tanh(unit_vectors @ projection)) / 2 * ((1 << BITS_PER_DIMENSION) - 1)
    ).astype(np.int64)


def _pieces(
    docs: pa.RecordBatch, storage_dtype: np.dtype, sequence_tokens: int
) -> Columns:
    """Split documents at sequence boundaries, using each document's global token `position`."""
    data, offsets = flatten_bytes(docs["ids"])
    offsets = offsets // storage_dtype.itemsize
    positions = docs["position"].to_numpy()
    sizes = np.diff(offsets)
    first_sequence_ids = positions // sequence_tokens
    piece_counts = (positions + sizes - 1) // sequence_tokens - first_sequence_ids + 1
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    sequence_ids = (first_sequence_ids - np.cumsum(piece_counts) + piece_counts)[
        doc_indices
    ] + np.arange(len(doc_indices))
    starts = np.maximum(sequence_ids * sequence_tokens - positions[doc_indices], 0)
    piece_offsets = np.append(offsets[doc_indices] + starts, offsets[-1])
    ids = to_binary_array(data.view(storage_dtype).astype("<u4"), piece_offsets)
    sequence_offsets = (positions[doc_indices] + starts) % sequence_tokens
    return (
        docs["doc_id"].take(doc_indices),
        sizes[doc_indices],
        starts,
        np.diff(piece_offsets),
        ids,
        sequence_ids,
        sequence_offsets,
    )

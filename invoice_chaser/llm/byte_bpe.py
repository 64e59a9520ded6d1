"""Byte-level BPE over overlapping chunks, matching the output of the `tiktoken` library.

Long texts are split into overlapping chunks, which are distributed and pre-tokenized in parallel. The
chunks are merged where their pre-token boundaries realign (see `pre_tokens`), and the pre-tokens are
then encoded. Texts that fit in one chunk go through the same steps without a shuffle.

Token ids are packed into a binary value as little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    xxhash64,
)

from invoice_chaser.llm.arrays import (
    iter_batch_ranges,
    flatten_bytes,
    lengths_to_offsets,
)
from invoice_chaser.llm.frames import select_id_and_text
from invoice_chaser.llm.pre_tokens import (
    LOOKAHEAD_BYTES,
    PreTokenizer,
    character_classes,
    iter_chunk_bounds,
)
from invoice_chaser.llm.ranked_tokens import RankedTokens
from invoice_chaser.llm.tasks import (
    SLICE_BYTES,
    Columns,
    slice_batches_by_bytes,
    map_partitions,
    map_texts,
    align_batches_to_groups,
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunks start every `size` bytes and overlap by `overlap` bytes. Neither setting affects the token ids."""

    size: int = 32_768
    overlap: int = 256

    def __post_init__(self) -> None:
        if min(self.size, self.overlap) <= LOOKAHEAD_BYTES:
            raise ValueError(f"size and overlap must exceed {LOOKAHEAD_BYTES} bytes")


def encode(
    docs: DataFrame,
    vocabulary: RankedTokens,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return `doc_id` and the packed token `ids` of each row, including rows with duplicate or null ids.

    Null or empty text produces no token ids, and long text is never truncated. There are no special tokens.
    Merges of equal rank are applied leftmost first. Invalid UTF-8 is treated as the replacement character.
    Other columns are ignored, and empty input produces no rows.
    """
    return _encode_documents(
        docs, vocabulary, chunking, lambda ids: [ids], "ids binary"
    )


def decode(encoded: DataFrame, vocabulary: RankedTokens) -> DataFrame:
    """Decode each row's packed `ids`, returning `doc_id` and the concatenated token bytes as `decoded`.

    The output is binary because a token sequence can end mid-character. Null and unknown ids produce no bytes.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, "ids"):
            yield batch["doc_id"], vocabulary.decode(batch["ids"].fill_null(b""))

    return map_partitions(
        encoded.select(col("doc_id").cast("long"), "ids"),
        decode_partition,
        "doc_id long, decoded binary",
    )


def round_trip(
    docs: DataFrame,
    vocabulary: RankedTokens,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Encode and decode in one pass, returning each row's `doc_id`, packed `ids` and `decoded` bytes."""
    return _encode_documents(
        docs,
        vocabulary,
        chunking,
        lambda ids: [ids, vocabulary.decode(ids)],
        "ids binary, decoded binary",
    )


def _encode_documents(
    docs: DataFrame,
    vocabulary: RankedTokens,
    chunking: ChunkingConfig,
    build_columns: Callable[[pa.Array], Columns],
    fields: str,
) -> DataFrame:
    """Encode each row and return its `doc_id` with the `fields` that `build_columns` derives from the token ids."""
    pre_tokenizer = PreTokenizer(character_classes())

    def encode_single_chunks(texts: pa.Array) -> Columns:
        data, offsets = flatten_bytes(texts)
        return build_columns(
            vocabulary.encode(data, pre_tokenizer.split(data, offsets), offsets)
        )

    def merge_and_encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, _ in align_batches_to_groups(batches, "text_hash"):
            doc_offsets = np.append(
                np.flatnonzero(batch["start"].to_numpy() == 0), batch.num_rows
            )
            for start, end in iter_batch_ranges(
                flatten_bytes(batch["chunk"])[1][doc_offsets], SLICE_BYTES
            ):
                merged = [
                    _merge_chunks(batch[low:high], pre_tokenizer)
                    for low, high in pairwise(doc_offsets[start : end + 1])
                ]
                texts, splits = zip(*merged, strict=True)
                ids = vocabulary.encode(
                    np.concatenate(texts),
                    np.concatenate(splits),
                    lengths_to_offsets(list(map(len, texts))),
                )
                yield *batch.select(["copies", "doc_id"]).take(
                    doc_offsets[start:end]
                ).columns, *build_columns(ids)

    texts = select_id_and_text(docs).withColumn("text", coalesce("text", lit("")))
    is_long = octet_length("text") > chunking.size + chunking.overlap
    valid_text = make_valid_utf8("text")
    encoded_short = map_texts(
        texts.filter(~is_long).withColumn("text", valid_text),
        encode_single_chunks,
        fields,
    )
    chunks = _pre_tokenize_chunks(
        _build_chunks(texts.filter(is_long).withColumn("text", valid_text), chunking),
        pre_tokenizer,
    )
    sorted_chunks = chunks.repartition("text_hash").sortWithinPartitions(
        "text_hash", "doc_id", "start"
    )
    encoded_long = map_partitions(
        sorted_chunks, merge_and_encode, f"copies long, doc_id long, {fields}"
    )
    return encoded_short.union(
        encoded_long.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
            "copies"
        )
    )


def _build_chunks(texts: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Split texts into chunks and shuffle them. Chunks of duplicate rows are deduplicated and counted in `copies`."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, "text"):
            data, offsets = flatten_bytes(batch["text"])
            chunks = [
                (row, start, data[text_start + start : text_start + end].tobytes())
                for row, (text_start, text_end) in enumerate(pairwise(offsets))
                for start, end in iter_chunk_bounds(
                    data[text_start:text_end], chunking.size, chunking.overlap
                )
            ]
            rows, starts, contents = map(pa.array, zip(*chunks, strict=True))
            yield batch["doc_id"].take(rows), batch["text_hash"].take(
                rows
            ), starts, contents

    hashed = texts.withColumn("text_hash", xxhash64("doc_id", "text"))
    chunks = map_partitions(
        hashed, chunk_partition, "doc_id long, text_hash long, start long, chunk binary"
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def _pre_tokenize_chunks(chunks: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Add a `split` column holding each chunk's pre-token boundary mask, packed as one bit per byte."""

    def pre_tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches_by_bytes(batches, "chunk"):
            data, offsets = flatten_bytes(batch["chunk"])
            splits = np.split(pre_tokenizer.split(data, offsets), offsets[1:-1])
            yield *batch.columns, pa.array(
                [np.packbits(split).tobytes() for split in splits]
            )

    return map_partitions(
        chunks, pre_tokenize_partition, f"{chunks.schema.toDDL()}, split binary"
    )


def _merge_chunks(
    chunks: pa.RecordBatch, pre_tokenizer: PreTokenizer
) -> tuple[np.ndarray, np.ndarray]:
    """Reassemble a text's bytes and pre-token boundary mask from all of its chunks, which must be in order."""
    starts, contents, packed_splits = (
        chunks[name].to_pylist() for name in ("start", "chunk", "split")
    )
    data = np.empty(starts[-1] + len(contents[-1]), np.uint8)
    splits = []
    for start, content, bits in zip(starts, contents, packed_splits, strict=True):
        data[start : start + len(content)] = np.frombuffer(content, np.uint8)
        splits.append(
            (
                start,
                np.unpackbits(np.frombuffer(bits, np.uint8), count=len(content)).view(
                    bool
                ),
            )
        )
    return data, pre_tokenizer.stitch(data, splits)

"""Inverted term index, sharded by consecutive documents.

Each task indexes its own input partition, so text is never shuffled. Posting list length is
bounded by the shard size, even for very frequent terms.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from invoice_chaser.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_words,
)
from invoice_chaser.llm.frames import Workspace, select_id_and_text
from invoice_chaser.llm.tasks import Columns, slice_batches_by_bytes, map_partitions

# Binary layouts of `entries` for posting lists and shards. `doc` is the document's index within its shard.
POSTING_DTYPE = np.dtype([("doc", "<u4"), ("tf", "<u4")])
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8")])

ENTRIES_PER_SHARD = 2_000_000

# A prime larger than any task's shard count, so shard IDs are evenly distributed under any modulus.
_SHARD_ID_STRIDE = 1_000_003

# Terms consist of digits, ASCII letters and non-ASCII characters; all other ASCII bytes are delimiters.
_TERM_BYTE_MAP = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower(),
    np.uint8,
)


class TermIndex(NamedTuple):
    """Posting lists per shard and term (`lists`), documents per shard (`shards`), and corpus totals."""

    lists: DataFrame
    shards: DataFrame
    n_shards: int
    n_docs: int
    n_terms: int


class _Postings(NamedTuple):
    """A batch of documents with one posting per (term, document) pair. `codes` are indices into `terms`."""

    documents: np.ndarray
    terms: pa.Array
    codes: np.ndarray
    entries: np.ndarray


def tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts into runs of digits, ASCII letters and non-ASCII characters, lowercasing A-Z."""
    data, offsets = flatten_bytes(texts)
    return split_words(
        to_binary_array(_TERM_BYTE_MAP[data], offsets).view(pa.large_string())
    )


def build_index(
    docs: DataFrame,
    workspace: Workspace,
    vocabulary: pa.Array | None = None,
    shard_entries: int = ENTRIES_PER_SHARD,
) -> TermIndex:
    """Build a full-text index and materialize it in `workspace`.

    If `vocabulary` is given, only its terms get posting lists, but lengths and totals still include all terms.
    Rows with a null ID or no terms are dropped. Each remaining row is a document; duplicates are not removed.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard_id, chunks = TaskContext.get().partitionId() * _SHARD_ID_STRIDE, []
        for batch in slice_batches_by_bytes(batches, "text", limit=2 * shard_entries):
            chunks.append(_build_postings(batch, vocabulary))
            if (
                sum(len(chunk.entries) + len(chunk.documents) for chunk in chunks)
                >= shard_entries
            ):
                yield _build_shard_rows(shard_id, chunks)
                shard_id, chunks = shard_id + 1, []
        if chunks:
            yield _build_shard_rows(shard_id, chunks)

    schema = "shard long, term string, n_docs long, n_terms long, entries binary"
    index_df = workspace.keep(
        map_partitions(select_id_and_text(docs).dropna(), index_partition, schema)
    )
    posting_lists = index_df.filter(col("term").isNotNull()).drop("n_terms")
    shards = index_df.filter(col("term").isNull())
    totals = shards.agg(count("*"), F.sum("n_docs"), F.sum("n_terms")).first()
    return TermIndex(
        posting_lists,
        shards.select("shard", "entries"),
        *(total or 0 for total in totals),
    )


def _build_postings(batch: pa.RecordBatch, vocabulary: pa.Array | None) -> _Postings:
    codes, terms, offsets = tokenize_terms(batch["text"])
    lengths = np.diff(offsets)
    documents = np.rec.fromarrays(
        [batch["doc_id"].to_numpy(), lengths], DOCUMENT_DTYPE
    )[lengths > 0]
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(documents["length"]))
    if vocabulary is not None:
        in_vocab = np.asarray(pc.is_in(terms, vocabulary.cast(terms.type)))
        doc_indices = doc_indices[in_vocab[codes]]
        codes = lengths_to_offsets(in_vocab)[codes[in_vocab[codes]]]
        terms = terms.filter(in_vocab)
    term_doc_pairs, term_freqs = np.unique(
        codes.astype(np.int64) << 32 | doc_indices, return_counts=True
    )
    return _Postings(
        documents,
        terms,
        term_doc_pairs >> 32,
        np.rec.fromarrays([term_doc_pairs & 0xFFFFFFFF, term_freqs], POSTING_DTYPE),
    )


def _build_shard_rows(shard_id: int, chunks: list[_Postings]) -> Columns:
    """Build one row per term with postings in document order, plus a null-term row listing the documents."""
    documents, terms, codes, entries = zip(*chunks, strict=True)
    chunk_indices = offsets_to_parent_indices(
        lengths_to_offsets(list(map(len, entries)))
    )
    doc_offsets, term_offsets = (
        lengths_to_offsets(list(map(len, arrays))) for arrays in (documents, terms)
    )
    documents, entries = np.concatenate(documents), np.concatenate(entries)
    entries["doc"] += doc_offsets[chunk_indices].astype(np.uint32)
    terms = pa.concat_arrays(terms).dictionary_encode()
    codes = terms.indices.to_numpy()[
        np.concatenate(codes) + term_offsets[chunk_indices]
    ]
    doc_freqs = np.bincount(codes, minlength=len(terms.dictionary))
    posting_lists = to_binary_array(
        entries[np.argsort(codes, kind="stable")], lengths_to_offsets(doc_freqs)
    )
    return (
        np.full(len(doc_freqs) + 1, shard_id),
        pa.concat_arrays([terms.dictionary, pa.nulls(1, terms.dictionary.type)]),
        np.append(doc_freqs, len(documents)),
        np.append(np.zeros_like(doc_freqs), documents["length"].sum()),
        pa.concat_arrays(
            [posting_lists, to_binary_array(documents, np.array([0, len(documents)]))]
        ),
    )

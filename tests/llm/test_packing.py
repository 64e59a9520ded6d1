"""Tests for Hilbert curve ordering and for sequence packing without dropped or duplicated tokens."""

from collections import defaultdict
from itertools import groupby, product
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from invoice_chaser.llm import packing, queries
from tests.comparing import to_multiset
from tests.llm.corpus import documents, prose


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = packing.compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_preserves_tokens_and_groups_similar_documents(spark, codec, tokenizer):
    topic_rows = [
        (doc_id, f"{prose(doc_id % 3, 150)} {prose(doc_id, 2)}") for doc_id in range(60)
    ]
    rows = [
        *topic_rows,
        (100, None),
        (101, ""),
        (None, "no id"),
        (102, "twice"),
        (102, "twice"),
        (103, prose(9, 5000)),
    ]
    eos_id = codec.n_ids + 70_000
    pieces_df = packing.pack(
        documents(spark, rows), codec, end_id=eos_id, sequence_tokens=100
    )
    sequences = (
        packing.assemble_sequences(pieces_df, pad_id=7, sequence_tokens=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert {row.n_tokens for row in sequences[:-1]} == {100}
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), "<u4")
    *packed_docs, padding = np.split(
        token_stream, np.flatnonzero(token_stream == eos_id) + 1
    )
    assert to_multiset(packed_docs) == to_multiset(
        [*tokenizer.encode(text or "").ids, eos_id] for _, text in rows
    )
    assert padding.tolist() == (
        []
        if sequences[-1].n_tokens.bit_count() == 1
        else [7] * (100 - sequences[-1].n_tokens)
    )

    ordered_pieces = (
        pieces_df.filter("doc_id < 60").orderBy("sequence_id", "offset").collect()
    )
    assert len(list(groupby(row.doc_id % 3 for row in ordered_pieces))) <= 8


def test_sample_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, sample_dir, tokenizer
):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    token_ids_by_doc = {
        doc_id: [*encoding.ids, 2]
        for doc_id, encoding in zip(
            docs["doc_id"], tokenizer.encode_batch(docs["text"])
        )
    }
    position, doc_offsets = 0, defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 4096
        ) and piece.offset + piece.length <= 4096
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        position += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }

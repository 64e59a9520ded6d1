"""Test chunked byte-level BPE encoding against the `tiktoken` library."""

import base64
import os
import random
import subprocess
import sys
from hashlib import sha256
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit

from invoice_chaser.llm import byte_bpe, queries, ranked_tokens
from invoice_chaser.llm.arrays import flatten_bytes
from invoice_chaser.llm.pre_tokens import (
    PATTERN,
    PreTokenizer,
    character_classes,
    iter_chunk_bounds,
)
from invoice_chaser.llm.ranked_tokens import RankedTokens
from tests.comparing import to_multiset
from tests.llm.corpus import documents, prose

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a  b \n\n c\t'd ''s 'l 'll'll x'v  ",
    " \t\n\x0b\x0c\r\x1c\x85\xa0 ​",
    "It's WE'LL 'tis 3.14 ²½ İstanbul ΟΔΟΣ é 한글 漢字 🙂👍🏽 \x00",
    "a<|endoftext|>b",
    "a" * 1001 + " " + "ab" * 500 + "!" * 333 + " " * 200 + "1" * 77,
    prose(1, 3000).replace(" ", ""),
]
EDGE_CASE_TEXT_STRATEGY = st.text("'stdlrevm  \n é漢🙂1²!", max_size=120)


def library(file_name):
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def tokens():
    return RankedTokens.read(queries.RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids():
    return library(queries.RANK_FILE)


def make_splitter():
    return PreTokenizer(character_classes())


def split_single_text(data):
    return make_splitter().split(data, np.array([0, len(data)]))


def assert_matches_reference_tokenizer(tokens, reference_encode, texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    ids = tokens.encode(data, make_splitter().split(data, offsets), offsets)
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert tokens.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1))
def test_pre_token_boundaries_match_regex(texts):
    lengths = [
        len(pre_token.encode())
        for text in texts
        for pre_token in regex.findall(PATTERN, text)
    ]
    boundary_mask = make_splitter().split(*flatten_bytes(pa.array(texts)))
    assert (
        np.flatnonzero(boundary_mask).tolist() == np.cumsum([0, *lengths])[:-1].tolist()
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(st.tuples(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 40)), max_size=5),
    st.integers(9, 30),
    st.integers(9, 30),
)
def test_stitched_chunks_match_unchunked_split(parts, chunk_size, overlap):
    text = "x" + "".join(part + part[-1:] * repeats for part, repeats in parts)
    data = np.frombuffer(text.encode(), np.uint8)
    chunks = [
        (start, split_single_text(data[start:end]))
        for start, end in iter_chunk_bounds(data, chunk_size, overlap)
    ]
    assert (make_splitter().stitch(data, chunks) == split_single_text(data)).all()


@pytest.mark.parametrize(
    ("text", "most_bytes"),
    [(prose(2, 2000), 0), ("a" * 100_000, 300_000)],
    ids=["prose", "word"],
)
def test_stitch_resplits_only_pre_tokens_spanning_an_overlap_in_linear_time(
    monkeypatch, text, most_bytes
):
    data = np.frombuffer(text.encode(), np.uint8)
    splitter = make_splitter()
    resplit_sizes = []
    chunks = [
        (start, split_single_text(data[start:end]))
        for start, end in iter_chunk_bounds(data, 100, 30)
    ]
    monkeypatch.setattr(
        splitter,
        "split",
        lambda part, _: resplit_sizes.append(len(part)) or split_single_text(part),
    )
    assert (splitter.stitch(data, chunks) == split_single_text(data)).all()
    assert sum(resplit_sizes) <= most_bytes


@pytest.mark.parametrize(
    "file_name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_reference(file_name):
    assert_matches_reference_tokenizer(
        RankedTokens.read(file_name), library(file_name), EDGE_CASE_TEXTS
    )


def test_character_classes_match_reference_across_unicode_planes(tokens, expected_ids):
    code_points = [*range(0xD800), *range(0xE000, 0x110000, 7)]
    assert_matches_reference_tokenizer(
        tokens, expected_ids, [" ".join(f"{chr(code)}'s" for code in code_points)]
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aeilnst' .1É"), min_size=1))
def test_arbitrary_texts_match_reference(tokens, expected_ids, texts):
    assert_matches_reference_tokenizer(tokens, expected_ids, texts)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
    st.integers(1, 40),
)
def test_arbitrary_rank_order_and_tied_merges_match_reference(
    merged_tokens, word, repeats
):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token.encode(): rank for rank, token in enumerate(merged_tokens, 256)}
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def reference_encode(text):
        return np.array(encoding.encode_ordinary(text), "<u4").tobytes()

    assert_matches_reference_tokenizer(
        RankedTokens(ranks), reference_encode, [word, word * repeats]
    )
    with mock.patch.multiple(
        ranked_tokens, MAX_MATRIX_WIDTH=0, WINDOW_BYTES=3, WINDOW_OVERLAP_TOKENS=1
    ):
        assert_matches_reference_tokenizer(
            RankedTokens(ranks), reference_encode, [word, word * repeats]
        )


def test_window_expands_when_last_byte_changes_all_preceding_tokens():
    pre_token = bytes(range(201))
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        pre_token[i : i + 2]: 999 - i for i in range(200)
    }
    with mock.patch.multiple(ranked_tokens, WINDOW_BYTES=10):
        ids = RankedTokens(ranks).encode(
            np.frombuffer(pre_token, np.uint8), np.arange(201) == 0, np.array([0, 201])
        )
    assert np.frombuffer(ids[0].as_py(), "<u4").tolist() == [
        0,
        *(999 - i for i in range(1, 200, 2)),
    ]


@pytest.mark.parametrize(
    "alphabet", ["a", "=", " ", "01", "ACGT", "etaoinshr", "漢字語"]
)
def test_long_pre_tokens_are_merged_in_bounded_windows(tokens, expected_ids, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=30_001))
    with mock.patch.object(
        tokens, "_merge_window", wraps=tokens._merge_window
    ) as merge_spy:
        assert_matches_reference_tokenizer(tokens, expected_ids, [text])
    assert (
        max(len(call.args[0]) for call in merge_spy.call_args_list)
        < 2 * ranked_tokens.WINDOW_BYTES
    )


def test_objects_sent_to_executors_unpickle_without_package(tokens):
    load_script = "import pickle, sys; sys.modules['invoice_chaser'] = None; pickle.loads(sys.stdin.buffer.read())"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=cloudpickle.dumps((make_splitter(), tokens)),
        check=True,
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="single byte"):
        RankedTokens({b"a": 0})
    with pytest.raises(ValueError, match="overlap"):
        byte_bpe.ChunkingConfig(overlap=0)


@pytest.mark.parametrize(
    "chunking",
    [byte_bpe.ChunkingConfig(), byte_bpe.ChunkingConfig(size=50, overlap=20)],
)
def test_every_row_is_encoded_and_decoded(spark, tokens, expected_ids, chunking):
    long_text = prose(3, 1000, "abcdé漢") * (chunking.size // 1000 + 1)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "a"),
        (None, long_text),
        (21, long_text),
        (21, long_text),
        (21, f"{long_text}!"),
    ]
    rows += [(22, "very long " * 15 * chunking.size)]
    encoded_df = byte_bpe.encode(documents(spark, rows), tokens, chunking)
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, expected_ids(text)) for doc_id, text in rows
    )
    assert to_multiset(byte_bpe.decode(encoded_df, tokens)) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_handles_invalid_utf8_unknown_ids_and_empty_input(spark, tokens):
    invalid_utf8_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    assert (
        byte_bpe.round_trip(invalid_utf8_df, tokens).first().decoded == "a�b".encode()
    )
    invalid_id_rows = [
        (1, None),
        (2, np.array([0, 2**32 - 1, 50_256, 1], "<u4").tobytes()),
    ]
    assert to_multiset(
        byte_bpe.decode(
            spark.createDataFrame(invalid_id_rows, "doc_id long, ids binary"), tokens
        )
    ) == to_multiset([(1, b""), (2, b'!"')])
    assert byte_bpe.round_trip(documents(spark, []), tokens).collect() == []


def test_sample_digests_match_reference(spark, sample_dir, expected_ids):
    def compute_digests(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert to_multiset(queries.byte_token_round_trip(spark, sample_dir)) == to_multiset(
        compute_digests(**row) for row in rows
    )

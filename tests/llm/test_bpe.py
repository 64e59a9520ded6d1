"""Test BPE encoding and decoding against the `tokenizers` library."""

import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from invoice_chaser.llm import bpe, queries
from tests.comparing import to_multiset
from tests.llm.corpus import documents, prose

EDGE_CASE_TEXTS = [
    "",
    " \t\n\x0b\x0c\r\x1c\x85  ​",
    "It's WE'LL ''s 'tis 3.14 ²½ ªº",
    "İstanbul ΟΔΟΣ é ́x ǅ ẞ 한글 漢字 🙂👍🏽 \x00",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 1001 + " " + "ab" * 500 + "!" * 333,
    prose(1, 3000).replace(" ", ""),
    " ".join(f"{chr(code)} a{chr(code)}b" for code in range(0x500)),
]


def assert_matches_reference_tokenizer(codec, tokenizer, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_edge_case_texts_match_reference(codec, tokenizer):
    assert_matches_reference_tokenizer(codec, tokenizer, EDGE_CASE_TEXTS)


def test_very_long_words_match_reference(codec, tokenizer):
    long_word = "".join(np.random.default_rng(0).choice(list("aeilnorst"), 300_000))
    assert_matches_reference_tokenizer(
        codec,
        tokenizer,
        [long_word, "a cat", f"{long_word[:900]}{'e' * 501} {long_word[900:2000]}"],
    )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aeilnst' .1É"), min_size=1))
def test_arbitrary_texts_match_reference(codec, tokenizer, texts):
    assert_matches_reference_tokenizer(codec, tokenizer, texts)


def test_whitespace_preserving_tokenizer_round_trips():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    codec = bpe.Codec(path)
    assert_matches_reference_tokenizer(
        codec, Tokenizer.from_file(str(path)), EDGE_CASE_TEXTS
    )
    assert (
        codec.decode(codec.encode(pa.array(EDGE_CASE_TEXTS))).to_pylist()
        == EDGE_CASE_TEXTS
    )


def test_splits_between_unmergeable_bytes(codec):
    assert codec.merges.forced_cuts(np.frombuffer(b"the7th", np.uint8)).tolist() == [
        0,
        0,
        1,
        1,
        0,
        1,
    ]


def test_rejects_unsupported_tokenizer(tokenizer, tmp_path):
    path = tmp_path / "random.json"
    path.write_text(
        tokenizer.to_str().replace('"dropout":null', '"dropout":0.1'), encoding="utf-8"
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.Codec(path)


def test_every_row_is_encoded_and_decoded(spark, codec):
    docs_df = documents(
        spark,
        [(1, "The cat"), (1, "The cat"), (None, "a"), (2, None), (3, "a " * 2_500_000)],
    )
    decoded_df = bpe.decode(bpe.encode(docs_df, codec), codec)
    long_text = " ".join(["a</w>"] * 2_500_000)
    assert to_multiset(decoded_df) == to_multiset(
        [
            (1, "the</w> cat</w>"),
            (1, "the</w> cat</w>"),
            (None, "a</w>"),
            (2, ""),
            (3, long_text),
        ]
    )
    invalid_ids_df = spark.createDataFrame(
        [(1, None), (2, [0, None, -1, 10**6, 1])], "doc_id long, ids array<int>"
    )
    assert to_multiset(bpe.decode(invalid_ids_df, codec)) == to_multiset(
        [(1, ""), (2, '! "')]
    )


def test_sample_digests_match_reference(spark, sample_dir, tokenizer):
    def compute_digests(doc_id, text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        parts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return doc_id, len(ids), *(sha256(part.encode()).hexdigest() for part in parts)

    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert to_multiset(queries.token_round_trip(spark, sample_dir)) == to_multiset(
        compute_digests(**row) for row in rows
    )

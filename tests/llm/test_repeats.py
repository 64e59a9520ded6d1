"""Tests comparing induced suffix sorting with a naive sort, and repeat removal with brute-force window counts."""

from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
from hypothesis import example, given, settings
from hypothesis import strategies as st

from invoice_chaser.llm import queries
from invoice_chaser.llm.repeats import (
    RepeatSearchConfig,
    remove_repeats,
    find_repeated_spans,
)
from invoice_chaser.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.comparing import to_multiset
from tests.llm.corpus import documents, replace_random_words, prose


def brute_force_repeated_spans(texts, window_size):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                removed[start : start + window_size] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield len(data), tuple(map(tuple, spans.tolist())), np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.binary(min_size=1)
    | st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff" * 9]), min_size=1).map(
        b"".join
    )
)
@example(prose(1, 3000, "ab").encode())
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == expected_order
    expected_lcp = [
        0,
        *(
            len(commonprefix([text[i:], text[j:]]))
            for i, j in zip(expected_order, expected_order[1:])
        ),
    ]
    assert (
        compute_permuted_lcp(data, np.array(expected_order))[expected_order].tolist()
        == expected_lcp
    )


def test_spans_match_brute_force_with_skewed_anchors(spark):
    passage = prose(1, 20)
    min_length_text = prose(2, 20)[:40]
    short_text = prose(3, 20)[:39]
    long_text = prose(4, 30_000)
    texts = [
        *(
            f"{prose(10 + seed, 9)}{passage[: 25 + seed]}{prose(200 + seed, 9)}"
            for seed in range(90)
        ),
        *(
            f"{delimiter}{part}{delimiter}"
            for delimiter in "12"
            for part in (min_length_text, short_text)
        ),
        *[
            long_text,
            replace_random_words(long_text, 1, 2000),
            "a" * 40,
            "b" * 41,
            "né " * 500 + "end",
            prose(5, 900, "x"),
            "",
            None,
        ],
        *[prose(6, 30), prose(6, 30)[:30], prose(6, 30)[30:60]],
    ]
    rows = [*enumerate(texts), (None, passage), (7, prose(7, 30)), (7, prose(7, 30))]
    actual = find_repeated_spans(
        documents(spark, rows), RepeatSearchConfig(min_bytes=40, shard_bytes=3000)
    ).collect()
    expected = zip(rows, brute_force_repeated_spans([text for _, text in rows], 40))
    assert to_multiset(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ) == to_multiset((doc_id, *result) for (doc_id, _), result in expected)


def test_partially_repeated_multibyte_character_is_fully_removed(spark):
    docs_df = documents(
        spark,
        enumerate(["1ä0123456789é.", "2Ť0123456789è!", "0123456789", "clean", None]),
    )
    cleaned_df = remove_repeats(docs_df, RepeatSearchConfig(min_bytes=10))
    assert to_multiset(cleaned_df) == to_multiset(
        documents(spark, enumerate(["1.", "2!", "", "clean", None]))
    )


def test_sample_digests(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, remaining_bytes) in zip(
            docs["doc_id"], brute_force_repeated_spans(docs["text"], 200)
        )
    ]
    assert to_multiset(
        queries.repeated_passages(spark, str(data_root / "sf0.001"))
    ) == to_multiset(expected)

"""Tests for BM25 search with accumulator pruning, compared against brute-force scoring."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from invoice_chaser.llm import lexical_search, queries, sql
from invoice_chaser.llm.frames import Workspace
from invoice_chaser.llm.lexical_search import (
    PostingList,
    BM25Config,
    accumulate_scores,
    extract_query_terms,
    search_bm25,
    search_index,
)
from invoice_chaser.llm.term_index import build_index
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpus import documents, prose

EDGE_CASE_DOCS = [
    (1, "The CAT, the hat; thé É é_x\x7fy"),
    (2, "cat"),
    (2, "cat"),
    (3, "CAT"),
    (4, None),
    (5, ""),
    (6, "?! ..."),
    (None, "cat dog"),
    (7, f"{'filler ' * 700_000}dog\xa0food dog"),
]
EDGE_CASE_QUERIES = [
    (1, "cat cat"),
    (2, "É"),
    (2, "dog"),
    (3, None),
    (4, "--"),
    (5, "unheard"),
    (None, "cat"),
    (6, "X Y"),
]


def make_queries(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(query_rows, docs, k, config):
    doc_term_freqs = [
        (doc_id, Counter(tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None and tokenize(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def score(query_terms, term_freqs):
        length_norm = (
            100
            - config.length_percent
            + config.length_percent * term_freqs.total() * n_docs // n_terms
        )
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        matches = [
            (idf[term], term_freqs[term]) for term in query_terms & term_freqs.keys()
        ]
        return sum(
            weight * (10**9 * tf // (1000 * tf + config.saturation * length_norm))
            for weight, tf in matches
        )

    for query_id in {query_id for query_id, _ in query_rows} - {None}:
        query_terms = {
            term
            for row_id, text in query_rows
            if row_id == query_id
            for term in tokenize(text)
        }
        top_docs = sorted(
            (-score(query_terms, term_freqs), doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:k]
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        )


def gains(amounts):
    docs = sorted(amounts)
    return PostingList(
        np.array(docs), np.array([amounts[doc] for doc in docs]), max(amounts.values())
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(0, 6), min_size=1), max_size=6
    ),
    st.integers(1, 4),
    st.lists(st.integers(1, 15), max_size=4),
)
def test_pruning_keeps_top_k_documents_and_ties_with_exact_scores(
    postings, k, competing_scores
):
    exact_scores = sum(map(Counter, postings), Counter())
    accumulators = np.zeros(12, np.int64)
    docs, scores = accumulate_scores(
        list(map(gains, postings)),
        k,
        np.array(competing_scores, np.int64),
        accumulators,
    )
    threshold = sorted([*exact_scores.values(), *competing_scores, *[0] * k])[-k]
    assert scores.tolist() == [exact_scores[doc] for doc in docs] and len(
        set(docs)
    ) == len(docs)
    assert (
        {doc for doc, score in exact_scores.items() if score >= threshold}
        <= set(docs)
        <= set(exact_scores)
    )
    assert not accumulators.any()


def test_common_terms_create_no_accumulators():
    rare = gains({3: 50, 700: 40, 900: 45})
    common = gains(dict.fromkeys(range(1000), 2))
    docs, scores = accumulate_scores(
        [rare, common, common], 2, np.empty(0, np.int64), np.zeros(1000, np.int64)
    )
    assert dict(zip(docs, scores)) == {3: 54, 900: 49}


def test_sharded_index_is_reusable_across_configs_and_block_sizes(spark):
    docs = [
        (999 - seed, f"ab {prose(seed, seed % 40, 'abc') if seed % 3 else 'ba same'}")
        for seed in range(600)
    ]
    query_rows = [(seed, f"{prose(-seed, seed, 'abc')} ab") for seed in range(30)] + [
        (-1, "same")
    ]
    with Workspace(spark) as workspace:
        index = build_index(documents(spark, docs), workspace, shard_entries=200)
        query_terms_df = workspace.keep(
            extract_query_terms(make_queries(spark, query_rows))
        )
        assert index.n_shards > 20 and index.n_docs == 600
        for k, config, block_size in [
            (10, BM25Config(8, 90), 50),
            (1, BM25Config(0, 100), 1000),
        ]:
            assert to_multiset(
                search_index(query_terms_df, index, k, config, block_size)
            ) == to_multiset(brute_force_search(query_rows, docs, k, config))


@pytest.mark.parametrize("vocabulary_bytes", [lexical_search.MAX_VOCABULARY_BYTES, 0])
def test_edge_case_rows_with_and_without_broadcast_vocabulary(
    spark, monkeypatch, vocabulary_bytes
):
    monkeypatch.setattr(lexical_search, "MAX_VOCABULARY_BYTES", vocabulary_bytes)
    result_df = search_bm25(
        make_queries(spark, EDGE_CASE_QUERIES), documents(spark, EDGE_CASE_DOCS), 3
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_search(EDGE_CASE_QUERIES, EDGE_CASE_DOCS, 3, BM25Config())
    )
    expected_ranks = [(1, 1, 1), (1, 2, 2), (1, 3, 2), (2, 1, 1), (2, 2, 7), (6, 1, 1)]
    assert to_multiset(result_df, "query_id", "rank", "doc_id") == to_multiset(
        expected_ranks
    )


def test_empty_queries_or_documents_return_no_rows(spark):
    assert (
        search_bm25(
            make_queries(spark, []), documents(spark, EDGE_CASE_DOCS[:7])
        ).collect()
        == []
    )
    assert (
        search_bm25(
            make_queries(spark, EDGE_CASE_QUERIES),
            documents(spark, EDGE_CASE_DOCS[4:7]),
        ).collect()
        == []
    )


def test_benchmark_query_matches_sql_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_matches(spark, sample_dir), sample_dir, sql.BENCHMARK_MATCHES
    )

"""Tests for the Chosen Path similarity join, compared against a brute-force all-pairs search."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, explode

from invoice_chaser.llm import near_duplicates
from invoice_chaser.llm.near_duplicates import ChosenPathConfig, cluster_near_duplicates
from invoice_chaser.llm.shingles import (
    compute_minhash_signature,
    compute_intersection_sizes,
    build_shingle_sets,
)
from tests.comparing import to_multiset
from tests.llm.corpus import (
    find_connected_components,
    documents,
    replace_random_words,
    prose,
)


def plain_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_near_duplicates(rows):
    shingle_sets = {
        doc_id: plain_shingles(text) for doc_id, text in rows if doc_id is not None
    }
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left
        and 100 * (overlap := len(left & right))
        >= 75 * (len(left) + len(right) - overlap)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [
        (
            doc_id,
            len(plain_shingles(text)),
            roots.get(doc_id),
            roots.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    ]


def test_shingle_set_and_intersection_sizes_match_reference():
    texts = [
        "",
        " \t\r\n",
        "One",
        "one\x0btwo",
        "É a",
        "é A",
        "a b",
        "a b c d e",
        "a b c d e f",
        "x " * 40,
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    expected_sets = list(map(plain_shingles, texts))
    assert list(map(len, shingle_sets)) == list(map(len, expected_sets))
    intersection_sizes = compute_intersection_sizes(shingle_sets)
    assert all(
        intersection_sizes[i, j] == len(expected_sets[i] & expected_sets[j])
        for i, j in combinations(range(len(texts)), 2)
    )


def test_minhash_estimates_jaccard_similarity():
    text = prose(1, 2000)
    shingle_sets = build_shingle_sets(
        pa.array([text, replace_random_words(text, 2, 60)]), 5
    )
    multipliers = np.random.default_rng(0).integers(
        0, 1 << 32, 4000, np.uint32
    ) | np.uint32(1)
    match_rate = np.equal(
        *(compute_minhash_signature(shingles, multipliers) for shingles in shingle_sets)
    ).mean()
    assert match_rate == pytest.approx(
        len(np.intersect1d(*shingle_sets)) / len(np.union1d(*shingle_sets)), abs=0.03
    )


def test_tree_count_increases_with_depth_and_recall():
    assert (
        ChosenPathConfig(recall=0.9).trees(8)
        < ChosenPathConfig().trees(8)
        < ChosenPathConfig().trees(20)
    )


@pytest.mark.parametrize("leaf_size", [512, 12])
def test_clusters_match_brute_force(spark, leaf_size):
    words = prose(1, 60).split()
    base_text = prose(2, 200)
    passage = prose(3, 60)
    long_text = prose(4, 60_000)
    texts = [
        *(" ".join(words[start : start + 25]) for start in (0, 3, 6, 10)),
        *(replace_random_words(base_text, seed, 1 + seed % 8) for seed in range(80)),
        *(f"{passage} {prose(100 + seed, 8 + seed)}" for seed in range(60)),
        *[
            long_text,
            replace_random_words(long_text, 1, 500),
            "Short text",
            "SHORT\n TEXT",
            "short texts",
            "",
            "",
            " ",
            None,
            None,
        ],
    ]
    rows = [
        *zip(range(500, 0, -3), texts),
        (None, base_text),
        (7000, passage),
        (7000, passage),
        (-5, long_text),
    ]
    expected = brute_force_near_duplicates(rows)
    assert [root for _, _, root, _ in expected[:4]] == [494, 494, 494, 491]
    assert to_multiset(
        cluster_near_duplicates(
            documents(spark, rows), ChosenPathConfig(leaf_size=leaf_size)
        )
    ) == to_multiset(expected)


def test_shingle_replication_is_bounded_for_boilerplate_and_duplicate_rows(
    spark, monkeypatch
):
    original_map_groups = near_duplicates.map_groups
    shuffled_set_counts = []

    def map_groups_spy(df, *args):
        shuffled_set_counts.append(df.count() if "shingles" in df.columns else 0)
        return original_map_groups(df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    rows = [(seed, f"{prose(0, 84)} {prose(seed, 18)}") for seed in range(1, 601)]
    rows += [(700, replace_random_words(rows[0][1], 1, 1)), (701, prose(0, 84)[:-20])]
    duplicates_df = documents(spark, [rows[0]]).withColumn(
        "row", explode(array_repeat("row", 50_000))
    )
    result_df = cluster_near_duplicates(
        documents(spark, rows).union(duplicates_df), ChosenPathConfig(leaf_size=50)
    )
    expected = brute_force_near_duplicates(rows)
    assert to_multiset(result_df) == to_multiset(expected + expected[:1] * 50_000)
    assert 0 < sum(shuffled_set_counts) < 3 * len(rows)

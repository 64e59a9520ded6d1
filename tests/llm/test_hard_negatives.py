"""Test secondary-sort hard negative mining against brute-force scoring and sorting of all pairs."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from invoice_chaser.llm import queries, sql
from invoice_chaser.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    pack_sort_key,
    sweep,
)
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpus import with_conflicting_columns

INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)


def make_labelled_vectors(spark, rows, label_type="int"):
    vectors_df = spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<double>, own_label {label_type}"
    )
    return (
        with_conflicting_columns(vectors_df)
        .drop("label")
        .withColumnRenamed("own_label", "label")
    )


def expected_triplets(anchor_id, candidates, mining):
    """Yield the expected triplets for one anchor, given (id, score, is_positive) for every other row."""
    ranked = sorted(candidates, key=lambda row: (-row[1], row[0]))
    for positive_id, positive_score, _ in [row for row in ranked if row[2]][
        : mining.positives
    ]:
        eligible_negatives = [
            row
            for row in ranked
            if not row[2]
            and mining.min_percent * positive_score
            <= 100 * row[1]
            <= 100 * positive_score
        ]
        for rank, (negative_id, negative_score, _) in enumerate(
            eligible_negatives[: mining.negatives], 1
        ):
            yield anchor_id, positive_id, rank, negative_id, positive_score, negative_score


def brute_force_triplets(vectors, labels, anchor_ids, mining):
    for anchor_id in anchor_ids:
        scores = (vectors.astype(object) @ vectors[anchor_id].astype(object)).tolist()
        candidates = [
            (vec_id, score, labels[vec_id] == labels[anchor_id])
            for vec_id, score in enumerate(scores)
            if vec_id != anchor_id
        ]
        yield from expected_triplets(anchor_id, candidates, mining)


@given(
    st.lists(
        st.tuples(
            INT64_STRATEGY | st.just(0), INT64_STRATEGY, INT64_STRATEGY | st.just(0)
        )
    )
)
def test_keys_sort_by_anchor_descending_score_and_id(pairs):
    assert sorted(pairs, key=lambda pair: pack_sort_key(*pair)) == sorted(
        pairs, key=lambda p: (p[0], -p[2], p[1])
    )


@given(
    st.lists(st.tuples(st.integers(-3, 12), st.booleans()), max_size=40),
    st.sampled_from([0, 80, 100]),
)
def test_sweep_over_unpruned_pairs_matches_brute_force(pairs, min_percent):
    mining = MiningConfig(positives=40, negatives=2, min_percent=min_percent)
    candidates = [
        (vec_id, score, is_positive)
        for vec_id, (score, is_positive) in enumerate(pairs)
    ]
    keys = sorted(
        (pack_sort_key(anchor_id, vec_id, score), is_positive)
        for anchor_id in (-1, 7)
        for vec_id, score, is_positive in candidates
    )
    assert to_multiset(sweep(mining, iter(keys))) == to_multiset(
        row
        for anchor_id in (-1, 7)
        for row in expected_triplets(anchor_id, candidates, mining)
    )


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(positives=2, negatives=7, min_percent=50, block_size=100),
    ],
)
def test_matches_brute_force_with_multiple_blocks_ties_and_duplicate_vectors(
    spark, mining
):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((700, 3))
    labels = rng.choice(list("aaabcd"), 700).tolist()
    vectors[::3] = [2.0, 1.0, 0.0]
    vectors_df = make_labelled_vectors(
        spark, zip(range(700), vectors.tolist(), labels), "string"
    )
    result_df = mine_hard_negatives(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, mining, scale=4
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_triplets(
            np.floor(4 * vectors).astype(int), labels, range(0, 700, 4), mining
        )
    )


def test_large_scores_are_exact_and_overflow_raises(spark):
    vectors = np.array(
        [
            [2**31 + 1, 3],
            [2**31 + 2, 0],
            [2**31 + 1, -1],
            [2**31 + 2, 1],
            [0, 2**40],
            [2**31, 5],
        ]
    )
    labels = [0, 0, 1, 1, 1, 1]
    vectors_df = make_labelled_vectors(
        spark, zip(range(6), vectors.astype(float).tolist(), labels)
    )
    result_df = mine_hard_negatives(vectors_df.filter("vec_id = 0"), vectors_df)
    assert (
        to_multiset(result_df)
        == to_multiset(brute_force_triplets(vectors, labels, [0], MiningConfig()))
        and result_df.count() == 2
    )
    with pytest.raises(Exception, match="overflows 64 bits"):
        mine_hard_negatives(vectors_df.filter("vec_id = 0"), vectors_df, scale=4)


def test_ignores_invalid_rows_and_handles_empty_input(spark):
    invalid_rows = [
        (1, None, 0),
        (2, [9.0, None], 1),
        (3, [float("inf")], 1),
        (4, [9.0], None),
        (None, [9.0], 1),
    ]
    valid_rows = [
        (0, [1.0], 0),
        (0, [1.0], 0),
        (5, [10.0, 4.0], 0),
        (6, [8.9], 1),
        (6, [9.0], 1),
        (7, [7.0], 1),
    ]
    valid_rows += [(8, [], 0), (9, [0.5, 3.0], 2), (10, [-2.0], 0), (11, [-2.0], 1)]
    vectors_df = make_labelled_vectors(spark, invalid_rows + valid_rows)
    assert to_multiset(
        mine_hard_negatives(vectors_df.filter("vec_id < 5"), vectors_df)
    ) == to_multiset([(0, 5, 1, 6, 10, 8), (0, 8, 1, 9, 0, 0)])
    assert mine_hard_negatives(vectors_df, vectors_df.filter("false")).collect() == []
    assert mine_hard_negatives(vectors_df.filter("false"), vectors_df).collect() == []


def test_sample_triplets_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    assert_matches_sql(
        queries.hard_negatives(spark, data_dir), data_dir, sql.HARD_NEGATIVES
    )

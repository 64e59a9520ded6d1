"""Tests for the dual-tree top-k search, compared against brute-force scoring of all pairs."""

import numpy as np
import pytest

from invoice_chaser.llm import queries, sql, top_k
from invoice_chaser.llm.cover_tree import NO_SCORE, DualTreeSearch, build_cover_tree
from invoice_chaser.llm.top_k import top_inner_products
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpus import embeddings


def brute_force_top_k(points, query_ids, k):
    for query_id in query_ids:
        scores = points @ points[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def make_search(points, k):
    ids = np.arange(len(points))
    search = DualTreeSearch(points[::7], ids[::7], points, ids, k)
    actual = search.run(np.full(len(ids[::7]), NO_SCORE), leaf_points=8)
    assert list(zip(*actual)) == [
        (query_id, *rest)
        for query_id, _, *rest in brute_force_top_k(points, ids[::7], k)
    ]
    return search


def test_cover_tree_satisfies_nesting_covering_and_separation():
    points = np.random.default_rng(0).standard_normal((500, 3))
    nodes = [build_cover_tree(points, leaf_points=4)]
    for node in nodes:
        assert (
            np.linalg.norm(points[node.members] - node.centre, axis=1).max()
            <= node.radius
        )
        if node.children:
            centres = np.array([child.centre for child in node.children])
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
                np.triu_indices(len(centres), 1)
            ]
            assert (centres[0] == node.centre).all() and distances.min() >= max(
                child.radius for child in node.children
            )
            assert sorted(
                np.concatenate([child.members for child in node.children])
            ) == sorted(node.members)
            nodes += node.children


@pytest.mark.parametrize(("reach", "width"), [(1, 3), (100, 20), (2**29, 4)])
def test_search_is_exact_with_ties_high_dimensions_and_large_scores(reach, width):
    make_search(np.random.default_rng(1).integers(-reach, reach + 1, (400, width)), 5)


def test_radius_bounds_prune_most_pairs_in_low_dimensions():
    assert (
        make_search(
            np.random.default_rng(2).integers(-999, 999, (3500, 2)), 3
        ).pairs_scored
        < 500 * 3500 / 5
    )


def test_matches_brute_force_across_cells_and_blocks_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).standard_normal((1500, 3))
    vectors[::3] = [3.0, 3.0, 0.0]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = top_inner_products(
        embeddings_df, embeddings_df, 4, scale=16, block_size=200
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(np.floor(16 * vectors).astype(int), range(1500), 4)
    )


def test_excludes_invalid_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [float("nan"), 1.0]),
        (4, [-float("inf")]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = embeddings(
        spark,
        [
            *invalid_rows,
            (5, [2.0, -0.5]),
            (5, [2.0, -0.5]),
            (6, [3.9]),
            (7, []),
            (8, [0.0, 4.0, 9.0]),
        ],
    )
    result_df = top_inner_products(
        embeddings_df.filter("vec_id <= 5"), embeddings_df, 5
    )
    assert to_multiset(result_df) == to_multiset(
        [(5, 1, 6, 6), (5, 2, 7, 0), (5, 3, 8, -4)]
    )


def test_accepts_large_norm_vectors_and_raises_only_on_overflow(spark):
    vectors = np.array([[1, 0], [1e7, 0], [0.5, 0.5], [9e6, 1], [0, 1e13]])
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    result_df = top_inner_products(embeddings_df, embeddings_df, 5, scale=256)
    assert to_multiset(result_df) == to_multiset(
        brute_force_top_k(
            np.floor(256 * vectors).astype(int).astype(object), range(5), 5
        )
    )
    for scale in (2**10, 1e290):
        with pytest.raises(Exception, match="overflows 64 bits"):
            top_inner_products(embeddings_df, embeddings_df, 5, scale=scale)


def test_data_rows_are_shuffled_twice_regardless_of_query_cell_count(
    spark, monkeypatch
):
    original_search = top_k._search
    data_row_counts = []

    def search_spy(tiles_df, k):
        data_row_counts.append(tiles_df.filter("floor IS NULL").count())
        return original_search(tiles_df, k)

    monkeypatch.setattr(top_k, "_search", search_spy)
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(4).standard_normal((2000, 32)).tolist())
    )
    assert top_inner_products(embeddings_df, embeddings_df, 1, scale=16).count() == 2000
    assert data_row_counts == [2000, 2000]


def test_nearest_embeddings_matches_sql_with_many_ties(spark, tmp_path):
    vectors = np.random.default_rng(5).integers(-2, 3, (1000, 4)) / 3
    embeddings(spark, [*enumerate(vectors.tolist()), (1000, None)]).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_matches_sql(
        queries.nearest_embeddings(spark, str(tmp_path)),
        str(tmp_path),
        sql.NEAREST_EMBEDDINGS,
    )

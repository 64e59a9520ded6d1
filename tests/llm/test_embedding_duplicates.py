"""Test the sorted-projection near-duplicate search against a brute-force pairwise comparison."""

import numpy as np
import pytest

from invoice_chaser.llm import embedding_duplicates, queries
from invoice_chaser.llm.embedding_duplicates import (
    ProjectionSearchConfig,
    cluster_embeddings,
)
from tests.comparing import to_multiset
from tests.llm.corpus import find_connected_components, embeddings


def test_edges_and_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((900, 32))
    near_threshold = base_vectors[:300] + 0.32 * rng.standard_normal((300, 32))
    dense_cluster = base_vectors[-1] + rng.uniform(
        0, 0.25, (600, 1)
    ) * rng.standard_normal((600, 32))
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, near_threshold, dense_cluster, 3 * base_vectors[[5, 5]]]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    config = ProjectionSearchConfig(window=16, block_size=100)
    result_df = cluster_embeddings(
        embeddings(spark, enumerate(vectors.tolist())), config
    )
    assert to_multiset(result_df) == to_multiset(
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    )


def make_vectors_at_cosine(unit_vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    return cosine * unit_vectors + np.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)


# With large blocks, tiling alone handles dense ranges; with small blocks, extra passes are worth their cost.
@pytest.mark.parametrize("block_size", [1024, 16])
def test_finds_pairs_in_dense_region(spark, block_size):
    rng = np.random.default_rng(2)
    dense_region = make_vectors_at_cosine(np.full((1500, 64), 1 / 8), 0.88, rng)
    unit_vectors = rng.permutation(
        np.vstack(
            [dense_region, make_vectors_at_cosine(dense_region[:500], 0.951, rng)]
        )
    )
    expected = (unit_vectors @ unit_vectors.T >= 0.95).sum(axis=1) - 1

    config = ProjectionSearchConfig(window=8, block_size=block_size)
    result_df = cluster_embeddings(
        embeddings(spark, enumerate(unit_vectors.tolist())), config
    )
    n_links = np.array([row.n_links for row in result_df.orderBy("vec_id").collect()])
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.995 * expected.sum()


def test_query_finds_all_edges_and_fetches_only_candidate_vectors(
    spark, tmp_path, monkeypatch
):
    original_map_groups = embedding_duplicates.map_groups
    fetched_counts = []

    def map_groups_spy(df, key, *args):
        fetched_counts.append(
            df.count() if "embedding" in df.columns and key != "tile" else 0
        )
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(embedding_duplicates, "map_groups", map_groups_spy)
    rng = np.random.default_rng(3)
    base_vectors = make_vectors_at_cosine(np.full((3000, 64), 1 / 8), 0, rng)
    neighbors = [
        make_vectors_at_cosine(base_vectors[:60], 0.951, rng),
        make_vectors_at_cosine(base_vectors[40:100], 0.949, rng),
        base_vectors[[7, 7]],
    ]
    unit_vectors = rng.permutation(np.vstack([base_vectors, *neighbors]))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    embeddings(spark, enumerate(unit_vectors.tolist())).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result_df = queries.near_duplicate_embeddings(spark, str(tmp_path))
    assert to_multiset(result_df) == to_multiset(
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    )
    assert 0 < sum(fetched_counts) < len(unit_vectors) / 5


def test_counts_edges_by_range_for_chains_and_all_pairs_for_dense_clusters(
    spark, monkeypatch
):
    original_tiled = embedding_duplicates.tiled
    replication_counts = {}

    def tiled_spy(members_df, *args):
        tiles_df = original_tiled(members_df, *args)
        if "earlier" in tiles_df.columns:
            replication_counts.update(tiles_df.groupBy("vec_id").count().collect())
        return tiles_df

    monkeypatch.setattr(embedding_duplicates, "tiled", tiled_spy)
    rng = np.random.default_rng(4)
    chain = [np.full((1, 64), 1 / 8)]
    for _ in range(2999):
        chain.append(
            make_vectors_at_cosine(chain[-1] / np.linalg.norm(chain[-1]), 0.98, rng)
        )
    dense_cluster = make_vectors_at_cosine(np.full((600, 64), -1 / 8), 0.975, rng)
    unit_vectors = np.vstack([*chain, *[chain[0]] * 40, dense_cluster])
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )

    config = ProjectionSearchConfig(window=8, block_size=16)
    result_df = cluster_embeddings(
        embeddings(spark, enumerate(unit_vectors.tolist())), config
    )
    assert to_multiset(result_df) == to_multiset(
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    )
    assert len(set(roots.values())) == 2
    assert (
        np.mean([replication_counts[vec_id] for vec_id in range(len(chain))])
        < len(chain) / config.block_size / 3
    )
    assert replication_counts[len(unit_vectors) - 1] == np.ceil(
        len(dense_cluster) / config.block_size
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (11, [1e300, 1e299]),
        (12, [1e-300]),
        (13, [-1.0, 0.0]),
        (13, [1.0, 0.0]),
    ]
    result_df = cluster_embeddings(
        embeddings(
            spark,
            [
                *enumerate(invalid_vectors),
                *valid_rows,
                valid_rows[0],
                (None, [1.0, 0.0]),
            ],
        )
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 13, 13, None)
    ]
    assert to_multiset(result_df) == to_multiset(
        [
            *singletons,
            (10, 2, 10, True),
            (10, 2, 10, True),
            (11, 2, 10, False),
            (12, 2, 10, False),
        ]
    )


def test_pass_count_grows_with_vector_count():
    assert (
        ProjectionSearchConfig().passes(0)
        < ProjectionSearchConfig().passes(10**5)
        < ProjectionSearchConfig().passes(10**9)
    )

"""Exact maximum inner product search (MIPS) using cover trees over both queries and data.

The trees share their top level: an epsilon-net of centroids partitions queries and data into *cells*.
Each query first searches its own cell and uses the k-th best score as a lower bound. A query cell then
probes only the data cells whose upper bound, derived from the covering radii, reaches its smallest lower
bound. Each data cell and the queries that probe it are hash-partitioned into full blocks, and a task
builds the lower tree levels for one query block and one data block. A data row is therefore shuffled
once for the queries in its own cell, and once per block of queries from other cells.
"""

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from invoice_chaser.llm.arrays import to_padded_matrix
from invoice_chaser.llm.cover_tree import (
    NO_SCORE,
    DualTreeSearch,
    build_epsilon_net,
    compute_score_upper_bound,
)
from invoice_chaser.llm.frames import (
    Workspace,
    filter_finite_vectors,
    materialize_until_release,
    deduplicate_vectors,
)
from invoice_chaser.llm.inner_products import quantize_embedding
from invoice_chaser.llm.tasks import Columns, map_batches, map_groups

# Number of vectors sampled to select centroids. The centroids affect performance only, not the result.
CENTROID_SAMPLE_SIZE = 4096
MAX_CELLS = 256
QUERIES_PER_CELL = 256


class _Cell(NamedTuple):
    number: int
    size: int
    radius: float


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    scale: float = 1,
    block_size: int = 8192,
) -> DataFrame:
    """Return the top `k` vectors per query (all if fewer) as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Each component x is quantized to the integer floor(scale * x), and the score is the exact inner product.
    Ties are broken by ascending `vec_id`, and a query never matches the vector with the same ID.

    In both inputs, rows with a null ID, a null vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Rows are deduplicated by ID, keeping the first valid vector in sort
    order. Other columns are ignored, and the result is empty if either input is empty. The job fails if
    a component or score overflows 64 bits.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and the block size must be positive")
    with Workspace(vectors.sparkSession) as workspace:
        queries, vectors = (
            workspace.keep(_quantize_vectors(df, scale)) for df in (queries, vectors)
        )
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(CENTROID_SAMPLE_SIZE)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        sample = (
            to_padded_matrix(sample).astype(np.float64)
            if len(sample)
            else np.zeros((1, 1))
        )
        centroids, _, _ = build_epsilon_net(
            sample,
            sample[0],
            0,
            min(MAX_CELLS, math.ceil(queries.count() / QUERIES_PER_CELL)),
        )
        queries, vectors = (
            workspace.keep(_assign_cells(df, centroids)) for df in (queries, vectors)
        )
        query_cells, data_cells = (_collect_cell_stats(df) for df in (queries, vectors))

        same_cell_pairs = [
            (query_cell, data_cell)
            for query_cell in query_cells
            for data_cell in data_cells
            if query_cell.number == data_cell.number
        ]
        unbounded_queries = queries.withColumn("floor", lit(NO_SCORE))
        local_top_k = workspace.keep(
            _rank_top_k(
                _search(
                    _build_tiles(
                        unbounded_queries, vectors, same_cell_pairs, block_size
                    ),
                    k,
                ),
                k,
            )
        )
        lower_bounds = local_top_k.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), "score"
        )
        queries = queries.join(lower_bounds, "vec_id", "left").withColumn(
            "floor", coalesce("score", lit(NO_SCORE))
        )
        min_bound_by_cell = dict(queries.groupBy("cell").min("floor").collect())
        cross_cell_pairs = [
            (query_cell, data_cell)
            for query_cell in query_cells
            for data_cell in data_cells
            if query_cell.number != data_cell.number
            and compute_score_upper_bound(
                centroids[query_cell.number],
                query_cell.radius,
                centroids[data_cell.number],
                data_cell.radius,
            )
            >= min_bound_by_cell[query_cell.number]
        ]
        return materialize_until_release(
            _rank_top_k(
                local_top_k.drop("rank").union(
                    _search(
                        _build_tiles(queries, vectors, cross_cell_pairs, block_size), k
                    )
                ),
                k,
            )
        )


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    return deduplicate_vectors(filter_finite_vectors(vectors)).withColumn(
        "embedding", quantize_embedding("embedding", scale)
    )


def _assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of each vector's nearest centroid as `cell`, and the `distance` to that centroid."""

    def assign_batch(batch: pa.RecordBatch) -> Columns:
        points = to_padded_matrix(batch["embedding"], centroids.shape[1]).astype(
            np.float64
        )
        padded_centroids = np.pad(
            centroids, [(0, 0), (0, points.shape[1] - centroids.shape[1])]
        )
        cells = (
            (padded_centroids**2).sum(axis=1) - 2 * points @ padded_centroids.T
        ).argmin(axis=1)
        return (
            batch["vec_id"],
            batch["embedding"],
            cells,
            np.linalg.norm(points - padded_centroids[cells], axis=1),
        )

    return map_batches(
        vectors,
        assign_batch,
        "vec_id long, embedding array<long>, cell int, distance double",
    )


def _collect_cell_stats(vectors: DataFrame) -> list[_Cell]:
    """Collect the size and covering radius of each non-empty cell (at most `MAX_CELLS` rows)."""
    return [
        _Cell(*row)
        for row in vectors.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ]


def _build_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    cell_pairs: list[tuple[_Cell, _Cell]],
    block_size: int,
) -> DataFrame:
    """Assign query and data rows to tiles for `cell_pairs` (at most `MAX_CELLS` squared pairs).

    Only query rows have a non-null `floor`.
    """
    query_counts = Counter()
    for query_cell, data_cell in cell_pairs:
        query_counts[data_cell] += query_cell.size

    def assign_tiles(
        df: DataFrame, side: str, other_side: str, routes: list[tuple[_Cell, _Cell]]
    ) -> DataFrame:
        routing_rows = [
            (
                source.number,
                target.number,
                math.ceil(query_counts[target] / block_size),
                math.ceil(target.size / block_size),
            )
            for source, target in routes
        ]
        columns = ["cell", "data_cell", "query_blocks", "data_blocks"]
        routing_table = pa.table(
            list(np.array(routing_rows, np.int64).reshape(-1, len(columns)).T), columns
        )
        blocks = df.join(
            broadcast(df.sparkSession.createDataFrame(routing_table)), "cell"
        ).select(
            "*",
            pmod(xxhash64("vec_id"), col(f"{side}_blocks")).alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )
        tile = xxhash64("data_cell", "query_block", "data_block")
        return blocks.select(tile.alias("tile"), "vec_id", "embedding", "floor")

    data_tiles = assign_tiles(
        vectors.withColumn("floor", lit(None)),
        "data",
        "query",
        [(cell, cell) for cell in query_counts],
    )
    return assign_tiles(queries, "query", "data", cell_pairs).union(data_tiles)


def _search(tiles: DataFrame, k: int) -> DataFrame:
    """Find each query's top `k` matches within each of its tiles."""

    def search_tile(tile: pa.RecordBatch) -> Columns:
        tile = tile.sort_by("vec_id")
        is_query = np.asarray(pc.is_valid(tile["floor"]))
        ids = tile["vec_id"].to_numpy()
        points = to_padded_matrix(tile["embedding"])
        if is_query.all() or not is_query.any():
            return [ids[:0]] * 3
        tree_search = DualTreeSearch(
            points[is_query], ids[is_query], points[~is_query], ids[~is_query], k
        )
        return tree_search.run(tile["floor"].drop_null().to_numpy())

    return map_groups(
        tiles, "tile", search_tile, "query_id long, vec_id long, score long"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )

"""Hard negative mining for contrastive training, using a secondary sort.

Blocks of anchors are scored against blocks of candidates. Each pair is packed into a composite key of
anchor, descending score and id, which the shuffle partitions by anchor and sorts. An iterator then scans
each anchor's scores: a positive opens a score window, and subsequent negatives fill the open windows.

Only pairs that can affect the result are shuffled: the positives, and each block's top negatives for
each window. The shuffle therefore holds a few rows per anchor and block rather than one per pair.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from invoice_chaser.llm.arrays import to_padded_matrix, mark_run_starts
from invoice_chaser.llm.frames import (
    Workspace,
    filter_finite_vectors,
    materialize_until_release,
)
from invoice_chaser.llm.inner_products import (
    choose_exact_dtype,
    quantize_embedding,
    compute_inner_products,
)
from invoice_chaser.llm.tasks import Columns, map_partitions, align_batches_to_groups

TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

SCORES_PER_BATCH = 2_000_000
KEYS_PER_TASK = 1_000_000

_KEY_FORMAT = ">3Q"
_SIGN_BIT = 1 << 63


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the maximum number of `positives` per anchor and of `negatives` per positive.

    A negative's score must be between `min_percent` and 100 percent of its positive's score, inclusive.
    `block_size` bounds the anchors and the candidates per task, and does not affect the result.
    """

    positives: int = 5
    negatives: int = 5
    min_percent: int = 80
    block_size: int = 32_768

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.block_size) < 1
            or not 0 <= self.min_percent <= 100
        ):
            raise ValueError(
                "the counts must be positive, and min_percent must lie between 0 and 100"
            )

    def lowest(self, score: int | np.ndarray) -> int | np.ndarray:
        """Return ceil(score * min_percent / 100) without integer overflow."""
        quotient, remainder = divmod(score, 100)
        return quotient * self.min_percent - (-remainder * self.min_percent) // 100


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    mining: MiningConfig = MiningConfig(),
    *,
    scale: float = 1,
) -> DataFrame:
    """Return `TRIPLET_SCHEMA` rows: each anchor's top positives (same `label`) and their negatives (other labels).

    Each element x is quantized to floor(scale * x), and a score is the exact inner product with the anchor.
    Higher scores rank first, ties go to the smaller `vec_id`, and an anchor never matches its own id.
    Anchors with no positive, positives with no negative in their window, and empty inputs produce no rows.

    In both inputs, a row is dropped if its id, label or vector is null, or if an element is null or
    non-finite. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the valid one that
    sorts first. Other columns are ignored. The job fails if an element or score overflows 64 bits.
    """
    spark = vectors.sparkSession
    with Workspace(spark) as workspace:
        anchors, vectors = (
            workspace.keep(_prepare_vectors(df, scale)) for df in (anchors, vectors)
        )
        grid = _BlockGrid(anchors.count(), vectors, mining.block_size)

        unbounded_anchors = anchors.withColumn("tops", array().cast("array<long>"))
        rank = row_number().over(
            Window.partitionBy("anchor_id").orderBy(desc("score"), "vec_id")
        )
        ranked_df = grid.scored(
            unbounded_anchors, partial(_find_top_positives, mining)
        ).withColumn("place", rank)
        positives = workspace.keep(
            ranked_df.filter(col("place") <= mining.positives).drop("place")
        )

        positive_scores = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
            collect_set("score").alias("tops")
        )
        negatives = grid.scored(
            anchors.join(positive_scores, "vec_id"),
            partial(_find_top_negatives, mining),
        )
        pairs = positives.withColumn("positive", lit(True)).union(
            negatives.withColumn("positive", lit(False))
        )

        max_keys = (
            grid.n_anchors * grid.data_blocks * mining.positives * mining.negatives
        )
        n_partitions = max(
            spark.sparkContext.defaultParallelism, max_keys // KEYS_PER_TASK
        )
        keyed_rdd = pairs.rdd.map(
            lambda pair: (pack_sort_key(*pair[:3]), pair.positive)
        )
        sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
            n_partitions, lambda key: zlib.crc32(key[:8])
        )
        return materialize_until_release(
            spark.createDataFrame(
                sorted_rdd.mapPartitions(partial(sweep, mining)), TRIPLET_SCHEMA
            )
        )


def pack_sort_key(anchor_id: int, vec_id: int, score: int) -> bytes:
    """Pack a 24-byte key that sorts by anchor, then by descending score, then by id."""
    return struct.pack(
        _KEY_FORMAT, anchor_id + _SIGN_BIT, ~score + _SIGN_BIT, vec_id + _SIGN_BIT
    )


def _unpack_sort_key(key: bytes) -> tuple[int, int, int]:
    anchor_id, inverted_score, vec_id = (
        part - _SIGN_BIT for part in struct.unpack(_KEY_FORMAT, key)
    )
    return anchor_id, ~inverted_score, vec_id


@dataclass
class _OpenWindow:
    positive_id: int
    top: int
    lowest: int
    taken: int = 0


def sweep(
    mining: MiningConfig, pairs: Iterable[tuple[bytes, bool]]
) -> Iterator[tuple[int, ...]]:
    """Yield `TRIPLET_SCHEMA` rows from a sorted stream of `(key, is_positive)` pairs.

    Only the open windows and the first negatives at the current score are held in memory. Those
    negatives are buffered because they also apply to a positive that has the same score but sorts later.
    """
    rows = ((*_unpack_sort_key(key), is_positive) for key, is_positive in pairs)
    for anchor_id, anchor_rows in groupby(rows, itemgetter(0)):
        windows: list[_OpenWindow] = []
        for score, score_rows in groupby(anchor_rows, itemgetter(1)):
            windows = [
                window
                for window in windows
                if score >= window.lowest and window.taken < mining.negatives
            ]
            tied_negatives: list[int] = []
            for _, _, vec_id, is_positive in score_rows:
                if not is_positive:
                    matches = [(window, vec_id) for window in windows]
                    tied_negatives = [*tied_negatives, vec_id][: mining.negatives]
                elif score >= mining.lowest(score):
                    windows.append(_OpenWindow(vec_id, score, mining.lowest(score)))
                    matches = [
                        (windows[-1], negative_id) for negative_id in tied_negatives
                    ]
                else:
                    continue
                for window, negative_id in matches:
                    if window.taken < mining.negatives:
                        window.taken += 1
                        yield anchor_id, window.positive_id, window.taken, negative_id, window.top, score


def _prepare_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    valid_df = filter_finite_vectors(vectors.filter(col("label").isNotNull()), "label")
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min(F.struct("embedding", "label")).alias("row")
    )
    return deduplicated_df.select(
        "vec_id",
        "row.label",
        quantize_embedding("row.embedding", scale).alias("embedding"),
    )


class _Tile:
    """An anchor block and a candidate block, held as row indices: `anchors` sorted by label and `data` by id."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].dictionary_encode().indices.to_numpy()
        self.tops = rows["tops"]
        is_anchor = np.asarray(rows["tops"].is_valid())
        anchors = np.flatnonzero(is_anchor)
        candidates = np.flatnonzero(~is_anchor)
        self.anchors, self.data = (
            anchors[np.argsort(self.labels[anchors])],
            candidates[np.argsort(self.ids[candidates])],
        )
        embeddings = to_padded_matrix(rows["embedding"])
        self.points = embeddings.astype(
            choose_exact_dtype(embeddings[anchors], embeddings[candidates])
        )

    def strips(self) -> list[np.ndarray]:
        """Split the anchors into batches sized to produce about `SCORES_PER_BATCH` scores at most."""
        n_batches = math.ceil(len(self.anchors) * len(self.data) / SCORES_PER_BATCH)
        return (
            np.array_split(self.anchors, min(n_batches, len(self.anchors)))
            if n_batches
            else []
        )


class _BlockGrid:
    """Anchors and candidates hash-partitioned into blocks by id. Each task processes one pair of blocks."""

    def __init__(self, n_anchors: int, vectors: DataFrame, block_size: int):
        self._vectors, self.n_anchors = vectors, n_anchors
        self._anchor_blocks = max(math.ceil(n_anchors / block_size), 1)
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        self.data_blocks = math.ceil(
            max(vectors.count() / block_size, parallelism / self._anchor_blocks)
        )

    def scored(
        self, anchors: DataFrame, select_pairs: Callable[[_Tile], Iterator[Columns]]
    ) -> DataFrame:
        """Apply `select_pairs` to every tile. `anchors` must hold its score windows' upper bounds in `tops`."""

        def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for tile, _ in align_batches_to_groups(batches, "tile"):
                yield from select_pairs(_Tile(tile))

        def replicate_to_tiles(
            rows: DataFrame,
            n_blocks: int,
            stride: int,
            n_other_blocks: int,
            other_stride: int,
        ) -> DataFrame:
            first_tile = pmod(xxhash64("vec_id"), lit(n_blocks)) * stride
            tile_ids = sequence(
                first_tile,
                first_tile + (n_other_blocks - 1) * other_stride,
                lit(other_stride),
            )
            return rows.withColumn("tile", explode(tile_ids.cast("array<int>")))

        anchor_axis = (self._anchor_blocks, self.data_blocks)
        candidate_axis = (self.data_blocks, 1)
        candidates = replicate_to_tiles(self._vectors, *candidate_axis, *anchor_axis)
        combined_df = replicate_to_tiles(
            anchors, *anchor_axis, *candidate_axis
        ).unionByName(candidates, allowMissingColumns=True)
        tiles = combined_df.repartitionById(
            self._anchor_blocks * self.data_blocks, "tile"
        )
        return map_partitions(
            tiles, score_partition, "anchor_id long, vec_id long, score long"
        )


def _find_top_positives(mining: MiningConfig, tile: _Tile) -> Iterator[Columns]:
    """Yield each anchor's top positives in the tile, scoring only candidates whose label is in the anchor batch."""
    for anchors in tile.strips():
        candidates = tile.data[np.isin(tile.labels[tile.data], tile.labels[anchors])]
        is_eligible = (tile.labels[anchors, None] == tile.labels[candidates]) & (
            tile.ids[anchors, None] != tile.ids[candidates]
        )
        scores = compute_inner_products(
            tile.points[anchors], tile.points[candidates], is_eligible
        )
        if len(candidates) > mining.positives:
            masked_scores = np.where(is_eligible, scores, np.iinfo(np.int64).min)
            is_eligible &= (
                scores
                >= np.partition(masked_scores, -mining.positives, axis=1)[
                    :, -mining.positives, None
                ]
            )
        rows, columns, sorted_scores = _sort_by_score(scores, is_eligible)
        in_top_k = _rank_within_rows(rows) < mining.positives
        yield tile.ids[anchors[rows[in_top_k]]], tile.ids[
            candidates[columns[in_top_k]]
        ], sorted_scores[in_top_k]


def _find_top_negatives(mining: MiningConfig, tile: _Tile) -> Iterator[Columns]:
    """Yield the negatives that rank in the tile's top k for at least one of an anchor's score windows."""
    candidates = tile.data
    embeddings = tile.points[tile.data]
    for anchors in tile.strips():
        upper_bounds = np.array(
            [
                np.resize(positive_scores, mining.positives)
                for positive_scores in tile.tops.take(anchors).to_pylist()
            ],
            np.int64,
        )
        lower_bounds = mining.lowest(upper_bounds)
        is_eligible = (tile.labels[anchors, None] != tile.labels[candidates]) & (
            tile.ids[anchors, None] != tile.ids[candidates]
        )
        scores = compute_inner_products(tile.points[anchors], embeddings, is_eligible)
        is_eligible &= (scores >= lower_bounds.min(axis=1)[:, None]) & (
            scores <= upper_bounds.max(axis=1)[:, None]
        )
        rows, columns, sorted_scores = _sort_by_score(scores, is_eligible)
        in_top_k = np.zeros(len(rows), bool)
        for window in range(mining.positives):
            in_window = np.flatnonzero(
                (sorted_scores >= lower_bounds[rows, window])
                & (sorted_scores <= upper_bounds[rows, window])
            )
            in_top_k[
                in_window[_rank_within_rows(rows[in_window]) < mining.negatives]
            ] = True
        yield tile.ids[anchors[rows[in_top_k]]], tile.ids[
            candidates[columns[in_top_k]]
        ], sorted_scores[in_top_k]


def _sort_by_score(
    scores: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and score of entries selected by `mask`, sorted by row, descending score and column."""
    rows, columns = np.nonzero(mask)
    selected_scores = scores[rows, columns]
    order = np.lexsort((~selected_scores, rows))
    return rows[order], columns[order], selected_scores[order]


def _rank_within_rows(rows: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based rank within its run of equal row indices."""
    positions = np.arange(len(rows))
    return positions - np.maximum.accumulate(
        np.where(mark_run_starts(rows), positions, 0)
    )

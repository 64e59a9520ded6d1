"""Near-duplicate embedding detection using random-projection LSH and a sorted-neighborhood search.

The method is from Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). Each
pass concatenates the signs of random projections into a key, sorts all vectors by it, and compares
each vector with a sliding window of its successors. Window comparisons use only short sketches built
from separate projections; full vectors are joined in to verify the remaining candidates. Verified
pairs from all passes are merged into connected components. A window can't hold all neighbors of a
vector in a large component, so the edges within each component are counted afterwards.

Vectors that share a key prefix in a pass form a *bucket*. Buckets too large for a window get a tiled
all-pairs comparison. A pair is therefore found if it shares a bucket in any pass, and that probability
depends only on its angle, not on the local density. If the measured bucket sizes make it cheaper, the
prefix is lengthened and extra passes are added to maintain recall.

Edges are also counted per bucket, each in the first pass where its endpoints collide. For most
components the cheapest option is an empty prefix, which gives an exact count in a single pass. A sparse
component, such as a long chain, uses a longer prefix to avoid comparing distant vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    posexplode,
    sequence,
    shiftright,
    xxhash64,
)

from invoice_chaser.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    label_components,
    to_padded_matrix,
    lengths_to_offsets,
    mix_hashes,
    reduce_to_star_edges,
)
from invoice_chaser.llm.frames import (
    Workspace,
    find_component_roots,
    filter_finite_vectors,
    compute_global_offsets,
    materialize_until_release,
    deduplicate_vectors,
)
from invoice_chaser.llm.tasks import Columns, map_batches, map_groups, map_partitions
from invoice_chaser.llm.tiles import (
    get_block_indices,
    estimate_tile_count,
    tiled,
    with_label_weights,
)
from invoice_chaser.operators.skew import aggregate_per_key

KEY_BITS = 62
SKETCH_BITS = 192

# Probability that the sketch prefilter rejects a pair exactly at the threshold.
PREFILTER_MISS_RATE = 1e-6

# Probability that such a pair is not counted in a sparse component. Component membership is unaffected.
LINK_COUNT_MISS_RATE = 1e-6


@dataclass(frozen=True)
class ProjectionSearchConfig:
    """LSH search settings. `recall` is the target probability of finding a pair exactly at the threshold."""

    threshold: float = 0.95
    recall: float = 0.999
    window: int = 256
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.window <= self.block_size
        ):
            raise ValueError(f"settings out of range: {self}")

    @property
    def sign_change(self) -> float:
        """Probability that a projection's sign differs for a pair at the threshold: its angle over 180 degrees."""
        return math.acos(self.threshold) / math.pi

    def prefix_bits(self, n_vectors: int) -> int:
        """Return the key prefix length that limits buckets to half a window for uniformly distributed vectors."""
        return max(1, math.ceil(math.log2(1 + 2 * n_vectors / self.window)))

    def passes_for_prefix(self, bits: int) -> int:
        """Return the number of passes needed to reach the target recall with a prefix of length `bits`."""
        collision_prob = (1 - self.sign_change) ** bits
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))

    def passes(self, n_vectors: int) -> int:
        """Return the number of initial passes, which run before bucket sizes are measured."""
        return self.passes_for_prefix(self.prefix_bits(n_vectors))

    def sketch_tolerance(self) -> int:
        """Return the maximum Hamming distance allowed between the sketches of a candidate pair."""
        flip_prob = self.sign_change
        distances = np.arange(SKETCH_BITS + 1)
        coefficients = np.array([math.comb(SKETCH_BITS, k) for k in distances], float)
        pmf = (
            coefficients
            * flip_prob**distances
            * (1 - flip_prob) ** (SKETCH_BITS - distances)
        )
        return int(np.searchsorted(pmf.cumsum(), 1 - PREFILTER_MISS_RATE))


def cluster_embeddings(
    vectors: DataFrame, settings: ProjectionSearchConfig = ProjectionSearchConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two vectors share an edge if their cosine similarity, in double precision, is at least the threshold.
    `n_links` counts direct neighbors. `component_id` is the component's smallest id, and that vector is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no edges and are
    kept. The same applies to rows with a null id, whose `component_id` is null. Shorter vectors are
    zero-padded. Rows that share an id are treated as one vector: the valid one that sorts first.
    """
    with Workspace(vectors.sparkSession) as workspace:
        valid_df = filter_finite_vectors(vectors).filter(
            exists("embedding", lambda x: x != 0)
        )
        valid_df = workspace.keep(deduplicate_vectors(valid_df))
        roots = _find_component_roots(valid_df, settings, workspace).toDF(
            "vec_id", "group"
        )
        members = roots.union(roots.select("group", "group").distinct())
        edge_counts = materialize_until_release(
            _count_edges(
                workspace.keep(_label_members(members, valid_df, settings)),
                settings,
                workspace,
            )
        )
    component_id = coalesce("group", "vec_id")
    return (
        vectors.select(col("vec_id").cast("long"))
        .join(edge_counts, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize the vectors. Max-abs scaling is applied first to avoid overflow and underflow when squaring."""
    matrix = to_padded_matrix(embeddings).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_component_roots(
    valid_df: DataFrame, settings: ProjectionSearchConfig, workspace: Workspace
) -> DataFrame:
    """Map each non-root vector to its root, the smallest id in its connected component."""
    n_vectors = valid_df.count()
    initial_passes = range(settings.passes(n_vectors))
    keys = workspace.keep(_build_sort_keys(valid_df, initial_passes, settings))
    edges = workspace.keep_narrow(
        _find_window_edges(keys, valid_df, settings, workspace).distinct()
    )
    roots = find_component_roots(edges, workspace).toDF("vec_id", "root")

    bits, oversized_buckets = _choose_prefix_buckets(
        keys, roots, n_vectors, settings, workspace
    )
    edges = roots
    if extra_passes := range(initial_passes.stop, settings.passes_for_prefix(bits)):
        extra_keys = workspace.keep(_build_sort_keys(valid_df, extra_passes, settings))
        edges = edges.union(
            _find_window_edges(extra_keys, valid_df, settings, workspace)
        )
        oversized_buckets = _find_oversized_buckets(
            keys.union(extra_keys), roots, bits, settings, workspace
        )
    elif oversized_buckets.isEmpty():
        return roots
    return find_component_roots(
        workspace.keep_narrow(
            edges.union(
                _find_tile_edges(oversized_buckets, valid_df, settings)
            ).distinct()
        ),
        workspace,
    )


def _compute_pass_keys(
    rows: np.ndarray, number: int, settings: ProjectionSearchConfig
) -> np.ndarray:
    hyperplanes = np.random.default_rng([settings.seed, number]).standard_normal(
        (rows.shape[1], KEY_BITS)
    )
    return (rows @ hyperplanes > 0) @ (1 << np.arange(KEY_BITS))


def _build_sort_keys(
    valid_df: DataFrame, passes: range, settings: ProjectionSearchConfig
) -> DataFrame:
    """Compute each vector's sort `key` for each `pass`."""

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            vectors = _normalize_vectors(batch["embedding"])
            for pass_id in passes:
                yield np.full(len(vectors), pass_id), _compute_pass_keys(
                    vectors, pass_id, settings
                ), batch["vec_id"]

    return map_partitions(valid_df, compute_keys, "pass int, key long, vec_id long")


def _build_sketches(valid_df: DataFrame, settings: ProjectionSearchConfig) -> DataFrame:
    """Compute each vector's `sketch`: the sign bits of random projections independent of the sort keys."""

    def compute_sketches(batch: pa.RecordBatch) -> Columns:
        vectors = _normalize_vectors(batch["embedding"])
        hyperplanes = np.random.default_rng(
            [settings.seed, 0, SKETCH_BITS]
        ).standard_normal((vectors.shape[1], SKETCH_BITS))
        return batch["vec_id"], to_binary_array(
            np.packbits(vectors @ hyperplanes > 0),
            np.arange(len(vectors) + 1) * SKETCH_BITS // 8,
        )

    return map_batches(valid_df, compute_sketches, "vec_id long, sketch binary")


def _find_window_candidates(
    keys: DataFrame,
    valid_df: DataFrame,
    settings: ProjectionSearchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Group the window pairs that pass the sketch prefilter into connected components within each sorted block.

    The `group` id is a hash of its members, so groups found in several passes are deduplicated.
    """
    window = settings.window
    max_distance = settings.sketch_tolerance()

    def prefilter_block(block: pa.RecordBatch) -> Columns:
        block, pairs = block.sort_by("position"), []
        ids = block["vec_id"].to_numpy()
        sketch_words = (
            flatten_bytes(block["sketch"])[0].view(np.uint64).reshape(len(block), -1)
        )
        for start in range(0, len(ids), window):
            current, lookahead = (
                sketch_words[start : start + window].T,
                sketch_words[start : start + 2 * window].T,
            )
            distances = sum(
                np.bitwise_count(left[:, None] ^ right)
                for left, right in zip(current, lookahead, strict=True)
            )
            pairs.append(
                np.argwhere(np.tril(np.triu(distances <= max_distance, 1), window))
                + start
            )
        roots = label_components(len(ids), *np.concatenate(pairs).T)
        group_ids = np.zeros(len(ids), np.int64)
        is_paired = np.bincount(roots)[roots] > 1
        np.add.at(group_ids, roots, mix_hashes(~ids.view(np.uint64)).view(np.int64))
        return group_ids[roots[is_paired]], ids[is_paired]

    positions = compute_global_offsets(
        keys, ["pass", "key", xxhash64("pass", "vec_id")], "vec_id", lit(1), workspace
    )

    # Overlap each block with the start of the next one so that its last windows are complete.
    bounds = (greatest(col("position") - window, lit(0)), col("position"))
    block_ids = sequence(*(floor(bound / settings.block_size) for bound in bounds))
    blocks_df = positions.join(
        _build_sketches(valid_df, settings), "vec_id"
    ).withColumn("block", explode(block_ids))
    return map_groups(
        blocks_df, "block", prefilter_block, "group long, vec_id long"
    ).distinct()


def _find_window_edges(
    keys: DataFrame,
    valid_df: DataFrame,
    settings: ProjectionSearchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return edges that connect, directly or transitively, at least the verified window pairs of all passes."""

    def verify_candidates(group: pa.RecordBatch) -> Columns:
        vectors = _normalize_vectors(group["embedding"])
        return reduce_to_star_edges(
            group["vec_id"].to_numpy(),
            *np.nonzero(np.triu(vectors @ vectors.T >= settings.threshold, 1)),
        )

    candidates = workspace.keep_narrow(
        _find_window_candidates(keys, valid_df, settings, workspace)
    )
    return map_groups(
        candidates.join(valid_df, "vec_id"),
        "group",
        verify_candidates,
        "vec_id long, partner long",
    )


def _find_oversized_buckets(
    keys: DataFrame,
    roots: DataFrame,
    bits: int,
    settings: ProjectionSearchConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return members of buckets too large for a window, with label weights. Connected members share a label."""
    bucketed_df = keys.select(
        xxhash64("pass", shiftright("key", KEY_BITS - bits)).alias("group"), "vec_id"
    )
    bucket_sizes = aggregate_per_key(bucketed_df, ["group"], count("*").alias("size"))
    members = bucketed_df.join(
        bucket_sizes.filter(col("size") > settings.window + 1), "group"
    ).join(roots, "vec_id", "left")
    members = members.select(
        "group",
        "vec_id",
        coalesce("root", "vec_id").alias("label"),
        lit(1).alias("weight"),
    )
    return workspace.keep_narrow(with_label_weights(workspace.keep_narrow(members)))


def _choose_prefix_buckets(
    keys: DataFrame,
    roots: DataFrame,
    n_vectors: int,
    settings: ProjectionSearchConfig,
    workspace: Workspace,
) -> tuple[int, DataFrame]:
    """Return a prefix length and its oversized buckets.

    The prefix grows as long as it saves more tile rows than the extra passes add. Every length reaches
    the target recall, so the choice only affects cost.
    """
    best, min_cost = None, math.inf
    for bits in range(settings.prefix_bits(n_vectors), KEY_BITS + 1, 2):
        passes = settings.passes_for_prefix(bits)
        if passes * n_vectors >= min_cost:
            break
        oversized_buckets = _find_oversized_buckets(
            keys, roots, bits, settings, workspace
        )
        tile_rows = (
            oversized_buckets.agg(
                F.sum(estimate_tile_count(settings.block_size))
            ).first()[0]
            or 0
        )
        cost = passes * (n_vectors + tile_rows / settings.passes(n_vectors))
        if cost >= min_cost:
            break
        best, min_cost = (bits, oversized_buckets), cost
    return best


def _find_tile_edges(
    oversized_buckets: DataFrame, valid_df: DataFrame, settings: ProjectionSearchConfig
) -> DataFrame:
    """Return edges between labels with the same connectivity as all verified pairs in the oversized buckets."""

    def verify_tile(tile: pa.RecordBatch) -> Columns:
        left, right = get_block_indices(tile)
        vectors = _normalize_vectors(tile["embedding"])
        labels = tile["label"].to_numpy()
        is_edge = (vectors[left] @ vectors[right].T >= settings.threshold) & (
            labels[left, None] != labels[right]
        )
        left_matches, right_matches = np.nonzero(is_edge)
        return reduce_to_star_edges(labels, left[left_matches], right[right_matches])

    tiles = tiled(
        oversized_buckets.join(valid_df, "vec_id"), "vec_id", settings.block_size
    )
    return map_groups(tiles, "tile", verify_tile, "vec_id long, partner long")


def _label_members(
    members: DataFrame, valid_df: DataFrame, settings: ProjectionSearchConfig
) -> DataFrame:
    """Add the label, embedding and weight that component members need for tiling.

    Members within half the threshold angle of their component's root form a clique, by the triangle
    inequality. They share a label, and every other member gets its own.
    """
    core_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-12

    def assign_labels(batch: pa.RecordBatch) -> Columns:
        vectors = _normalize_vectors(batch["embedding"])
        root_vectors = _normalize_vectors(batch["first"])
        dim = min(vectors.shape[1], root_vectors.shape[1])
        in_core = (vectors[:, :dim] * root_vectors[:, :dim]).sum(axis=1) >= core_cosine
        return (
            batch["group"],
            batch["vec_id"],
            np.where(in_core, batch["group"], batch["vec_id"]),
            batch["embedding"],
        )

    joined_df = members.join(valid_df, "vec_id").join(
        valid_df.toDF("group", "first"), "group"
    )
    schema = f"group long, vec_id long, label long, embedding {valid_df.schema['embedding'].dataType.simpleString()}"
    return map_batches(joined_df, assign_labels, schema).withColumn("weight", lit(1))


def _count_edges(
    members: DataFrame, settings: ProjectionSearchConfig, workspace: Workspace
) -> DataFrame:
    """Return each member's `group` and `n_links`: its same-label neighbors plus cross-label matches from tiles."""

    def count_tile_edges(tile: pa.RecordBatch) -> Columns:
        left, right = get_block_indices(tile)
        vectors = _normalize_vectors(tile["embedding"])
        labels = tile["label"].to_numpy()
        is_edge = (vectors[left] @ vectors[right].T >= settings.threshold) & (
            labels[left, None] != labels[right]
        )
        for prefixes in to_padded_matrix(tile["earlier"], min_width=0).T:
            is_edge &= prefixes[left, None] != prefixes[right]
        degrees = np.zeros(len(vectors), np.int64)
        degrees[left], degrees[right] = is_edge.sum(axis=1), is_edge.sum(axis=0)
        return tile["vec_id"].to_numpy()[degrees > 0], degrees[degrees > 0]

    tiles = tiled(
        _build_counting_buckets(members, settings, workspace),
        "vec_id",
        settings.block_size,
    )
    cross_label_counts = map_groups(
        tiles, "tile", count_tile_edges, "vec_id long, n_links long"
    )
    same_label_counts = members.join(
        aggregate_per_key(members, ["label"], (count("*") - 1).alias("n_links")),
        "label",
    )
    all_counts = same_label_counts.select("vec_id", "group", "n_links").unionByName(
        cross_label_counts, allowMissingColumns=True
    )
    return all_counts.groupBy("vec_id").agg(
        F.max("group").alias("group"), F.sum("n_links").alias("n_links")
    )


def _build_counting_buckets(
    members: DataFrame, settings: ProjectionSearchConfig, workspace: Workspace
) -> DataFrame:
    """Bucket members for edge counting, adding label weights and their prefixes from `earlier` passes.

    Each component is a single bucket, unless splitting it by key prefix produces fewer tile rows.
    """
    unsplit_df = with_label_weights(members).withColumn(
        "earlier", array().cast("array<long>")
    )
    tile_rows = F.sum(estimate_tile_count(settings.block_size))
    size = count("*")
    bits = ceil(log2(1 + 2 * size / settings.block_size))
    passes = ceil(
        math.log(LINK_COUNT_MISS_RATE) / log1p(-F.pow(1 - settings.sign_change, bits))
    )
    agg_exprs = {"whole_rows": tile_rows, "size": size, "bits": bits, "passes": passes}
    split_candidates = aggregate_per_key(
        unsplit_df, ["group"], *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    split_candidates = workspace.keep_narrow(
        split_candidates.filter(col("whole_rows") > col("size") * col("passes"))
    )
    if split_candidates.isEmpty():
        return unsplit_df

    split_df = workspace.keep_narrow(
        with_label_weights(
            workspace.keep_narrow(
                _split_by_prefix(members.join(split_candidates, "group"), settings)
            )
        )
    )
    costs = (
        split_df.groupBy(col("root").alias("group"))
        .agg(tile_rows.alias("split_rows"))
        .join(split_candidates, "group")
    )
    groups_to_split = workspace.keep_narrow(
        costs.filter(col("split_rows") < col("whole_rows")).select("group")
    )
    split_df = split_df.join(groups_to_split.toDF("root"), "root").join(
        members.select("vec_id", "embedding"), "vec_id"
    )
    return unsplit_df.join(groups_to_split, "group", "left_anti").unionByName(
        split_df.drop("root")
    )


def _split_by_prefix(members: DataFrame, settings: ProjectionSearchConfig) -> DataFrame:
    """Explode members to one row per pass. `group` becomes the bucket id, and `root` holds the original group."""

    def compute_prefixes(batch: pa.RecordBatch) -> Columns:
        vectors = _normalize_vectors(batch["embedding"])
        bits = batch["bits"].to_numpy()
        passes = batch["passes"].to_numpy()
        keys = np.column_stack(
            [
                _compute_pass_keys(vectors, pass_id, settings)
                for pass_id in range(passes.max())
            ]
        )
        prefixes = (keys >> (KEY_BITS - bits[:, None]))[
            np.arange(passes.max()) < passes[:, None]
        ]
        return (
            batch["group"],
            batch["vec_id"],
            batch["label"],
            pa.ListArray.from_arrays(lengths_to_offsets(passes), prefixes),
        )

    prefixes_df = map_batches(
        members,
        compute_prefixes,
        "root long, vec_id long, label long, prefixes array<long>",
    )
    return prefixes_df.select(
        "*", posexplode("prefixes").alias("pass", "prefix")
    ).select(
        xxhash64("root", "pass", "prefix").alias("group"),
        "root",
        "vec_id",
        "label",
        lit(1).alias("weight"),
        F.slice("prefixes", 1, col("pass")).alias("earlier"),
    )

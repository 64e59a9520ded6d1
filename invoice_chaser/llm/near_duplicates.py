"""Near-duplicate document detection using a chosen-path set similarity join.

The method is from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
Each tree node samples 1 / threshold MinHash functions on average and routes a document to one child
per function, keyed by the document's MinHash value. A pair at the threshold is therefore expected to
share one node per level, while less similar pairs quickly diverge. Small nodes are compared
exhaustively, and enough independent trees are built to reach the target recall.

Pairs are never materialized: each task reduces its matches to one edge per document. Large clusters
of near-duplicates, which branching cannot split, are first linked to a pivot and labelled as connected.
Documents generated from the same template land in the same nodes without being near-duplicates. An
exact upper bound on their pairwise overlap avoids comparing them with each other.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_max,
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from invoice_chaser.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    label_components,
    to_padded_matrix,
    lengths_to_offsets,
    offsets_to_parent_indices,
    reduce_to_star_edges,
)
from invoice_chaser.llm.frames import (
    ROW_KEY,
    Workspace,
    wrap_rows,
    find_component_roots,
    materialize_until_release,
    build_row_key,
    select_id_and_text,
)
from invoice_chaser.llm.shingles import (
    compute_minhash_signature,
    compute_intersection_sizes,
    build_shingle_sets,
)
from invoice_chaser.llm.tasks import (
    Columns,
    slice_batches_by_bytes,
    map_groups,
    map_partitions,
    map_texts,
)
from invoice_chaser.llm.tiles import (
    get_block_indices,
    estimate_tile_count,
    tiled,
    with_label_weights,
)
from invoice_chaser.operators.skew import aggregate_per_key

N_MINHASHES = 128
MIN_DEPTH = 9
MAX_LEVELS_PER_STEP = 3

# Skip exact verification if a pair's MinHash match count is this many standard deviations below the mean at the threshold.
PREFILTER_STD_DEVS = 4.5

# Shingles per unit of document weight. Weighting by size also bounds each block in bytes.
SHINGLES_PER_WEIGHT = 2048

# Above this weight, one comparison with a pivot is cheaper than prefiltering the same node in every tree.
OVERSIZED_NODE_WEIGHT = 64


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the chosen-path similarity join.

    `recall` is the minimum probability that a pair exactly at the threshold is compared. It holds for pairs
    that stay in oversized nodes down to the last level; most are compared on the first, with near certainty.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.995
    leaf_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.leaf_size > 0
        ):
            raise ValueError(f"settings out of range: {self}")

    def depth(self, n_sets: int) -> int:
        """Return the maximum tree depth, where all remaining nodes are compared, in multiple tiles if still large."""
        return max(MIN_DEPTH, (n_sets // self.leaf_size).bit_length())

    def trees(self, depth: int) -> int:
        """Return the number of trees of this depth needed for the target recall, allowing for MinHash sampling variance."""
        match_counts = np.arange(N_MINHASHES + 1)
        binomial_coeffs = np.array(
            [math.comb(N_MINHASHES, k) for k in match_counts], float
        )
        match_pmf = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (N_MINHASHES - match_counts)
        )
        p_extra_branch, n_branches = math.modf(1 / self.threshold)
        p_collision = np.ones(N_MINHASHES + 1)
        for _ in range(depth):
            p_miss = 1 - p_collision * match_counts / N_MINHASHES
            p_collision = 1 - p_miss**n_branches * (
                1 - p_extra_branch + p_extra_branch * p_miss
            )
        return next(
            n_trees
            for n_trees in count(1)
            if match_pmf[1:] @ (1 - p_collision[1:]) ** n_trees <= 1 - self.recall
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Documents are linked if the Jaccard similarity of their full shingle sets meets the threshold.
    `component_id` is the minimum id in the connected component, and the document with that id is kept.

    Rows with a null text, no words or a null id are never linked and are always kept; a null id gives
    a null `component_id`. Duplicate rows get the same result. An id shared by several texts gets a
    result for each text, and can merge their clusters. Texts are never truncated.
    """
    return _cluster_documents(docs, settings).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, with all columns, deduplicated by id and text."""
    duplicate_keys = (
        _cluster_documents(docs, settings).filter(~col("kept")).select(ROW_KEY)
    )
    return (
        wrap_rows(docs)
        .join(duplicate_keys.hint("merge"), ROW_KEY, "left_anti")
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )


def _cluster_documents(docs: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    texts = select_id_and_text(docs)
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.keep(_build_sketches(texts, settings))
        is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        sets = workspace.keep(
            sketches.filter(is_linkable)
            .groupBy("fingerprint")
            .agg(
                F.min("doc_id").alias("doc_id"),
                ceil(F.max("n_shingles") / SHINGLES_PER_WEIGHT).alias("weight"),
                any_value("tokens").alias("tokens"),
            )
        )
        edges = _ChosenPathForest(texts, settings, workspace).links(
            sets.drop("fingerprint")
        )
        roots = find_component_roots(edges, workspace).toDF("doc_id", "root")
        clusters = sets.join(roots, "doc_id", "left").select(
            "fingerprint", coalesce("root", "doc_id").alias("root")
        )
        component_id = when(is_linkable, col("root")).otherwise(col("doc_id"))
        result_cols = [
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        ]
        return materialize_until_release(
            sketches.join(clusters, "fingerprint", "left").select(
                *ROW_KEY, "doc_id", "n_shingles", *result_cols
            )
        )


def _build_sketches(texts: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set fingerprint and MinHash signature (`tokens`)."""
    multipliers = np.random.default_rng(settings.seed).integers(
        0, 1 << 32, N_MINHASHES, np.uint32
    ) | np.uint32(1)
    shingle_words = settings.shingle_words

    def sketch_batch(batch: pa.Array) -> Columns:
        sets = build_shingle_sets(batch, shingle_words)
        signatures = np.concatenate(
            [compute_minhash_signature(shingles, multipliers) for shingles in sets]
        )
        fingerprints = pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets])
        return (
            np.array([len(shingles) for shingles in sets]),
            fingerprints,
            pa.FixedSizeListArray.from_arrays(signatures, N_MINHASHES),
        )

    keyed_texts = texts.select(*build_row_key(), "doc_id", "text")
    return map_texts(
        keyed_texts,
        sketch_batch,
        "n_shingles long, fingerprint binary, tokens array<int>",
    )


@dataclass(frozen=True)
class _ChosenPathForest:
    """The trees for one join. Each node is a `group` as defined in `tiles`; a `label` marks sets known to be connected."""

    texts: DataFrame
    settings: ChosenPathConfig
    work: Workspace

    def links(self, sets: DataFrame) -> DataFrame:
        """Return verified edges between distinct sets that give the same connected components as all similar pairs."""
        depth = self.settings.depth(sets.count())
        n_trees = self.settings.trees(depth)
        sets = self.work.keep(self._with_first_nodes(sets, n_trees))
        pivot_edges = self._pivot_links(sets, n_trees)
        label = coalesce("label", "doc_id").alias("label")
        group = explode("nodes.group").alias("group")
        members = sets.join(pivot_edges, "doc_id", "left").select(
            "doc_id", "weight", label, group
        )
        signatures = sets.select("doc_id", "tokens")
        leaves = self._tiled(self._leaves(members, signatures, depth)).join(
            signatures, "doc_id"
        )
        candidates = self.work.keep_narrow(self._screened(leaves).distinct())
        with Workspace(sets.sparkSession) as temp_workspace:
            shingle_sets = temp_workspace.keep(self._shingled(candidates))
            return pivot_edges.union(
                self._confirmed(
                    self._tiled(self._cheapest_groups(candidates, shingle_sets)),
                    shingle_sets,
                )
            )

    def _tiled(self, members: DataFrame) -> DataFrame:
        return tiled(members, "doc_id", self.settings.leaf_size)

    def _children(self, nodes: Column) -> Column:
        """Return the children of an array of nodes that a set is routed to by its MinHash `tokens`."""
        seed = lit(self.settings.seed)

        def hash_child(node: Column, branch: Column) -> Column:
            branch_hash = xxhash64(node, branch, seed)
            return xxhash64(
                branch_hash, get("tokens", pmod(branch_hash, N_MINHASHES).cast("int"))
            )

        def expand_node(node: Column) -> Column:
            n_branches = floor(
                pmod(xxhash64(node, seed), 1000) / 1000 + 1 / self.settings.threshold
            )
            return transform(
                sequence(lit(1), n_branches), lambda branch: hash_child(node, branch)
            )

        return flatten(transform(nodes, expand_node))

    def _with_first_nodes(self, sets: DataFrame, n_trees: int) -> DataFrame:
        """Keep sets that share a first-level node and add those `nodes` as structs of `group`, `weight` and `pivot`."""
        members = sets.withColumn(
            "group", explode(self._children(sequence(lit(1), lit(n_trees))))
        )
        node = struct(
            "group", F.sum("weight").alias("weight"), F.min("doc_id").alias("pivot")
        )
        nodes = aggregate_per_key(
            members, ["group"], F.count("*").alias("size"), node.alias("node")
        ).filter(col("size") > 1)
        shared_nodes = (
            members.join(nodes, "group")
            .groupBy("doc_id")
            .agg(collect_list("node").alias("nodes"))
        )
        return sets.join(shared_nodes, "doc_id")

    def _pivot_links(self, sets: DataFrame, n_trees: int) -> DataFrame:
        """Assign a `label` to sets whose oversized nodes often share a pivot, by comparing them in blocks that include it."""
        oversized_nodes = F.filter(
            "nodes",
            lambda node: node["weight"]
            > min(OVERSIZED_NODE_WEIGHT, self.settings.leaf_size),
        )

        def score_pivot(node: Column) -> Column:
            frequency = F.size(
                F.filter("crowded", lambda other: other["pivot"] == node["pivot"])
            )
            return struct(
                frequency.alias("meetings"),
                node["weight"].alias("crowd"),
                node["pivot"].alias("pivot"),
            )

        best_pivots = sets.withColumn("crowded", oversized_nodes).select(
            "doc_id", inline(array(array_max(transform("crowded", score_pivot))))
        )
        candidates = best_pivots.filter(
            (col("meetings") >= n_trees / 2) & (col("pivot") != col("doc_id"))
        )
        block = pmod(xxhash64("doc_id"), ceil(col("crowd") / self.settings.leaf_size))
        candidates = self.work.keep(
            candidates.select(xxhash64("pivot", block).alias("tile"), "doc_id", "pivot")
        )
        if candidates.isEmpty():
            return candidates.select("doc_id", col("pivot").alias("label")).limit(0)
        tiles = candidates.drop("pivot").union(candidates.drop("doc_id").distinct())
        with Workspace(sets.sparkSession) as temp_workspace:
            return self._confirmed(tiles, temp_workspace.keep(self._shingled(tiles)))

    def _leaves(
        self, members: DataFrame, signatures: DataFrame, depth: int
    ) -> DataFrame:
        """Split nodes until they are small, excluding their dominant label, and return leaf members with label weights.

        Nodes that are still large deep in the tree shrink slowly, so weights are only recomputed every few levels.
        """
        leaves, level = [], 1
        while True:
            members = self.work.keep_narrow(with_label_weights(members))
            is_leaf = (col("other_weight") <= self.settings.leaf_size) | lit(
                level == depth
            )
            leaves.append(members.filter(is_leaf))
            if (oversized := members.filter(~is_leaf)).isEmpty():
                return reduce(DataFrame.unionByName, leaves)
            nodes = array("group")
            for _ in range(min(level, MAX_LEVELS_PER_STEP, depth - level)):
                nodes, level = self._children(nodes), level + 1
            child_members = oversized.join(signatures, "doc_id").select(
                "doc_id", "weight", "label", explode(nodes).alias("group")
            )
            members = self.work.keep_narrow(child_members)

    def _screened(self, tiles: DataFrame) -> DataFrame:
        """Prefilter all pairs in each tile by MinHash signature and return the connected groups of candidate pairs.

        Each group is keyed by its minimum label, so that candidates found by different trees are merged.
        """
        threshold = self.settings.threshold
        min_matches = N_MINHASHES * threshold - PREFILTER_STD_DEVS * math.sqrt(
            N_MINHASHES * threshold * (1 - threshold)
        )

        def prefilter_tile(tile: pa.RecordBatch) -> Columns:
            left, right = get_block_indices(tile)
            ids, labels, weights = (
                tile[name].to_numpy() for name in ("doc_id", "label", "weight")
            )
            low_bytes = to_padded_matrix(tile["tokens"]).astype(np.uint8)
            match_counts = np.bitwise_count(
                (low_bytes[left, None] == low_bytes[right]).view(np.uint64)
            ).sum(axis=2)
            src, dst = np.nonzero(
                (match_counts >= min_matches) & (labels[left, None] != labels[right])
            )
            src, dst = left[src], right[dst]
            roots = label_components(len(ids), src, dst)
            group_ids = labels.copy()
            np.minimum.at(group_ids, roots, labels)
            has_match = np.bincount(roots)[roots] > 1
            return (
                group_ids[roots[has_match]],
                ids[has_match],
                labels[has_match],
                weights[has_match],
            )

        return map_groups(
            tiles.drop("group"),
            "tile",
            prefilter_tile,
            "group long, doc_id long, label long, weight long",
        )

    def _shingled(self, members: DataFrame) -> DataFrame:
        """Compute the members' full sets as packed `shingles`, once per distinct (`doc_id`, `key_hash`)."""
        shingle_words = self.settings.shingle_words

        def shingle_batch(texts: pa.Array) -> Columns:
            sets = build_shingle_sets(texts, shingle_words)
            return [
                to_binary_array(
                    np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
                )
            ]

        texts = self.texts.join(
            aggregate_per_key(members, ["doc_id"]).hint("merge"), "doc_id", "left_semi"
        )
        distinct_texts = texts.select(
            "doc_id", "text", build_row_key()[1]
        ).dropDuplicates(["doc_id", "key_hash"])
        return map_texts(distinct_texts, shingle_batch, "shingles binary")

    def _cheapest_groups(
        self, candidates: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Return groups, with label weights, that cover every pair in a candidate group that could be linked.

        Overlapping groups are merged so that no pair is compared twice, unless they form a sparse chain
        whose union would need more tiles than the separate groups.
        """
        roots = find_component_roots(
            candidates.select("doc_id", "group"), self.work
        ).toDF("doc_id", "root")
        with_roots = candidates.join(roots, "doc_id", "left").withColumn(
            "root", coalesce("root", "doc_id")
        )
        members = self._with_loners_alike(
            self.work.keep_narrow(with_roots), shingle_sets
        )
        separate, merged = (
            with_label_weights(df) for df in (members, _regroup_by_root(members))
        )
        groupings = separate.withColumn("united", lit(False)).union(
            merged.withColumn("united", lit(True))
        )
        groupings = self.work.keep_narrow(groupings)
        cost = col("weight") * estimate_tile_count(self.settings.leaf_size)
        merge_savings = F.sum(when(col("united"), -cost).otherwise(cost))
        return groupings.join(
            aggregate_per_key(
                groupings, ["root"], (merge_savings >= 0).alias("united")
            ),
            ["root", "united"],
        )

    def _with_loners_alike(
        self, members: DataFrame, shingle_sets: DataFrame
    ) -> DataFrame:
        """Label low-overlap sets in multi-tile merged groups as "loner", so they are not compared with each other.

        A shingle unique to one set adds to a pair's union but never to its intersection. A set is low-overlap
        if it would fall below the threshold even against a set with the same proportion of unique shingles.
        """
        oversized = with_label_weights(_regroup_by_root(members)).filter(
            col("other_weight") > self.settings.leaf_size
        )
        if (
            oversized := self.work.keep_narrow(
                oversized.select("root", "doc_id").distinct()
            )
        ).isEmpty():
            return members

        def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches_by_bytes(batches, "shingles"):
                data, offsets = flatten_bytes(batch["shingles"])
                yield *batch.select(["root", "key_hash"]).take(
                    offsets_to_parent_indices(offsets // 8)
                ).columns, data.view(np.int64)

        sets = shingle_sets.join(oversized, "doc_id")
        exploded = map_partitions(
            sets, explode_shingles, "root long, key_hash long, shingle long"
        )
        doc_freqs = exploded.groupBy("root", "shingle").agg(
            F.count("*").alias("count"), F.min("key_hash").alias("key_hash")
        )
        unique_counts = sets.join(
            doc_freqs.filter(col("count") == 1).groupBy("key_hash").count(),
            "key_hash",
            "left",
        )
        size = length("shingles") / 8
        n_unique = coalesce("count", lit(0))
        threshold = self._threshold()
        is_low_overlap = (size - n_unique) * threshold.denominator < (
            size + n_unique
        ) * threshold.numerator
        overlap_flags = self.work.keep_narrow(
            unique_counts.groupBy("doc_id").agg(
                bool_and(is_low_overlap).alias("is_loner")
            )
        )
        label = when(col("is_loner"), lit("loner")).otherwise(
            col("label").cast("string")
        )
        return (
            members.join(overlap_flags, "doc_id", "left")
            .withColumn("label", label)
            .select(members.columns)
        )

    def _threshold(self) -> Fraction:
        return Fraction(self.settings.threshold).limit_denominator()

    def _confirmed(self, tiles: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Verify each tile by exact Jaccard similarity and link each `doc_id` to its component's minimum id (`label`)."""
        threshold = self._threshold()

        def verify_tile(tile: pa.RecordBatch) -> Columns:
            data, offsets = flatten_bytes(tile["shingles"])
            sizes = np.diff(offsets) // 8
            intersection = compute_intersection_sizes(
                np.split(data.view(np.uint64), offsets[1:-1] // 8)
            )
            union = sizes[:, None] + sizes - intersection
            is_similar = (intersection > 0) & (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            return reduce_to_star_edges(
                tile["doc_id"].to_numpy(), *np.nonzero(np.triu(is_similar, 1))
            )

        sets = shingle_sets.drop("key_hash").join(
            tiles.select("tile", "doc_id").hint("merge"), "doc_id"
        )
        return self.work.keep_narrow(
            map_groups(sets, "tile", verify_tile, "doc_id long, label long")
        )


def _regroup_by_root(members: DataFrame) -> DataFrame:
    """Set each member's `group` to its component `root` and deduplicate."""
    return members.withColumn("group", col("root")).distinct()

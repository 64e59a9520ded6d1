"""Cover trees and dual-tree maximum inner product search.

The tree is from Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), the
search from Curtin and Ram, "Dual-tree Fast Exact Max-Kernel Search" (2014). A node's children form an
epsilon-net of its points: their centres include the parent's centre, are separated by more than the
next scale, and cover every point within that distance.
"""

from dataclasses import dataclass, field

import numpy as np

from invoice_chaser.llm.inner_products import choose_exact_dtype, compute_inner_products

# The scale shrinks by this factor per level, or by less if a node would exceed MAX_CHILDREN.
SCALE_STEP = 1.3
MAX_CHILDREN = 16
MAX_LEAF_POINTS = 256

NO_SCORE = np.iinfo(np.int64).min


@dataclass
class Node:
    """A cover tree node. `members` holds the indices of its points, all within `radius` of `centre`."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)


def build_epsilon_net(
    points: np.ndarray, first_centre: np.ndarray, scale: float, max_centres: int
) -> tuple[np.ndarray, ...]:
    """Pick up to `max_centres` centres by farthest-first traversal, until all points are within `scale` of one.

    Return the centres, the index of each point's nearest centre, and the distance to that centre.
    """
    centres = [first_centre]
    nearest = np.zeros(len(points), np.intp)
    distances = np.linalg.norm(points - first_centre, axis=1)
    while distances.max() > scale and len(centres) < max_centres:
        centres.append(points[distances.argmax()].copy())
        new_distances = np.linalg.norm(points - centres[-1], axis=1)
        nearest[new_distances < distances] = len(centres) - 1
        distances = np.minimum(distances, new_distances)
    return np.array(centres), nearest, distances


def build_cover_tree(points: np.ndarray, leaf_points: int = MAX_LEAF_POINTS) -> Node:
    """Build a cover tree and return its root. `points` must not be empty."""
    points = points.astype(np.float64)
    root = Node(
        np.arange(len(points)),
        points[0],
        np.linalg.norm(points - points[0], axis=1).max(),
    )
    stack = [root]
    while stack:
        node = stack.pop()
        if len(node.members) > leaf_points and node.radius > 0:
            centres, nearest, distances = build_epsilon_net(
                points[node.members],
                node.centre,
                node.radius / SCALE_STEP,
                MAX_CHILDREN,
            )
            for index, centre in enumerate(centres):
                node.children.append(
                    Node(
                        node.members[nearest == index],
                        centre,
                        distances[nearest == index].max(),
                    )
                )
            stack += node.children
    return root


def compute_score_upper_bound(
    centre: np.ndarray, radius: float, other_centre: np.ndarray, other_radius: float
) -> float:
    """Return an upper bound on the inner product between points in two balls, allowing for rounding error."""
    norm = np.sqrt(centre @ centre)
    other_norm = np.sqrt(other_centre @ other_centre)
    max_norm_product = (norm + radius) * (other_norm + other_radius)
    return centre @ other_centre + max_norm_product * (1 + 1e-9) - norm * other_norm


class DualTreeSearch:
    """Find the top `k` points by inner product for each integer query vector, excluding the point with the same id.

    Scores below a query's minimum are ignored. Point ids must be in ascending order; ties go to the lowest id.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        points: np.ndarray,
        ids: np.ndarray,
        k: int,
    ):
        self._queries, self._points = (
            vectors.astype(choose_exact_dtype(queries, points))
            for vectors in (queries, points)
        )
        self._query_ids, self._ids = query_ids, ids
        self._scores = np.full((len(queries), k), NO_SCORE)
        self._found = np.full((len(queries), k), len(points))
        self.pairs_scored = 0

    def run(
        self, min_scores: np.ndarray, leaf_points: int = MAX_LEAF_POINTS
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, point ids and scores of all matches, grouped by query in descending score order."""
        self._scores[:] = min_scores[:, None]
        stack = [
            (
                np.inf,
                build_cover_tree(self._queries, leaf_points),
                build_cover_tree(self._points, leaf_points),
            )
        ]
        while stack:
            upper_bound, query_node, point_node = stack.pop()
            if upper_bound < self._scores[query_node.members, -1].min():
                continue
            if not query_node.children and not point_node.children:
                self._score(query_node.members, point_node.members)
                continue
            if point_node.children and (
                point_node.radius >= query_node.radius or not query_node.children
            ):
                pairs = [(query_node, child) for child in point_node.children]
            else:
                pairs = [(child, point_node) for child in query_node.children]
            candidates = [
                (
                    compute_score_upper_bound(
                        left.centre, left.radius, right.centre, right.radius
                    ),
                    left,
                    right,
                )
                for left, right in pairs
            ]
            stack += sorted(candidates, key=lambda candidate: candidate[0])
        rows, ranks = np.nonzero(self._found < len(self._points))
        return (
            self._query_ids[rows],
            self._ids[self._found[rows, ranks]],
            self._scores[rows, ranks],
        )

    def _score(self, query_indices: np.ndarray, point_indices: np.ndarray) -> None:
        """Score two leaves and update the top k. Points are batched because a leaf of duplicates can be large."""
        for start in range(0, len(point_indices), MAX_LEAF_POINTS):
            batch = point_indices[start : start + MAX_LEAF_POINTS]
            is_self_match = self._query_ids[query_indices, None] == self._ids[batch]
            scores = compute_inner_products(
                self._queries[query_indices], self._points[batch], ~is_self_match
            )
            self.pairs_scored += scores.size
            has_candidate = (scores >= self._scores[query_indices, -1:]).any(axis=1)
            rows = query_indices[has_candidate]
            is_self_match = is_self_match[has_candidate]
            scores = np.hstack(
                [
                    self._scores[rows],
                    np.where(is_self_match, NO_SCORE, scores[has_candidate]),
                ]
            )
            candidates = np.hstack(
                [self._found[rows], np.where(is_self_match, len(self._points), batch)]
            )
            top_k = np.lexsort((candidates, ~scores))[:, : self._scores.shape[1]]
            self._scores[rows] = np.take_along_axis(scores, top_k, axis=1)
            self._found[rows] = np.take_along_axis(candidates, top_k, axis=1)

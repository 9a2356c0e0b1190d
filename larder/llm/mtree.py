"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search in one shard.

The inner product is not a metric, so each vector is augmented with a component that raises its
norm to the maximum norm, the tree's ``reach``. Queries are augmented with a zero. The squared
distance is then ``|query|**2 + reach**2 - 2 * score``, so the nearest neighbor has the highest
score.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Distances are rounded but scores are not, so bounds are relaxed by this fraction of the norms.
_ROUNDING_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Each entry has a vector, which in an internal page routes to a child page.

    Attributes:
        targets: vector ids in a leaf, or child page numbers in an internal page.
        radii: covering radius of each entry's subtree; 0 in a leaf.
        parent_distances: distance from each entry to this page's routing vector.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class MTree:
    """An M-tree stored as a list of pages, root last.

    ``scored`` counts the inner products computed by searches.
    """

    def __init__(self, pages: list[Page], reach: float):
        self.pages = pages
        self.reach = reach
        self.scored = 0

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load the vectors by clustering them around sampled routing vectors."""
        points = vectors.astype(np.float64)
        squared_norms = np.square(points).sum(axis=1)
        points = np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])
        pages, rng = [], np.random.default_rng(0)

        def compute_distances(members: np.ndarray, center: int) -> np.ndarray:
            return np.linalg.norm(points[members] - points[center], axis=1)

        def add_page(members: np.ndarray, parent: int) -> int:
            is_leaf = len(members) <= page_size
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
            if not is_leaf:
                clusters = list(_split_into_clusters(points, members, page_size, rng))
                entries = np.array([center for _, center in clusters])
                targets = np.array([add_page(*cluster) for cluster in clusters])
                radii = np.array(
                    [compute_distances(*cluster).max() for cluster in clusters]
                )
            page = Page(
                is_leaf,
                targets,
                vectors[entries],
                radii,
                compute_distances(entries, parent),
            )
            pages.append(page)
            return len(pages) - 1

        add_page(np.arange(len(ids)), 0)
        return cls(pages, math.sqrt(squared_norms.max()))

    def search(
        self, query: np.ndarray, count: int, skip: int | None = None
    ) -> list[tuple]:
        """Return the top ``count`` (id, score) pairs, excluding id ``skip``.

        Ties go to the smaller id. Pages are visited best-first by their distance lower bound.
        """
        query_norm = float(np.linalg.norm(query))
        tolerance = _ROUNDING_TOLERANCE * (query_norm + self.reach)
        if query.dtype.kind == "i" and query_norm * self.reach >= 2**62:
            query = query.astype(object)

        def score_to_distance(scores: np.ndarray | float) -> np.ndarray:
            squared_distances = (
                query_norm**2 + self.reach**2 - 2 * np.asarray(scores, np.float64)
            )
            return np.sqrt(np.maximum(squared_distances, 0))

        top_k, min_score, radius = [], -math.inf, math.inf
        queue = [(0.0, len(self.pages) - 1, 0.0)]
        while queue and queue[0][0] <= radius:
            _, page_number, parent_distance = heapq.heappop(queue)
            page = self.pages[page_number]
            # Use the triangle inequality to prune entries without scoring them.
            candidates = np.flatnonzero(
                abs(parent_distance - page.parent_distances) - page.radii <= radius
            )
            scores, targets = page.vectors[candidates] @ query, page.targets[candidates]
            self.scored += len(candidates)
            if not page.is_leaf:
                distances = score_to_distance(scores)
                lower_bounds = distances - page.radii[candidates]
                for child in zip(
                    lower_bounds.tolist(), targets.tolist(), distances.tolist()
                ):
                    heapq.heappush(queue, child)
            elif (meets_min_score := scores >= min_score).any():
                matches = zip(
                    targets[meets_min_score].tolist(), scores[meets_min_score].tolist()
                )
                top_k += [pair for pair in matches if pair[0] != skip]
                top_k = sorted(top_k, key=lambda pair: (-pair[1], pair[0]))[:count]
                if len(top_k) == count:
                    min_score = top_k[-1][1]
                    radius = float(score_to_distance(min_score)) + tolerance
        return top_k


def _split_into_clusters(
    points: np.ndarray, members: np.ndarray, page_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield up to ``page_size`` (cluster, center) pairs, splitting any with over half the members."""
    num_centers = min(page_size - 1, math.ceil(2 * len(members) / page_size))
    centers = rng.choice(members, num_centers, replace=False)
    # All points have the same norm, so the nearest center has the highest inner product.
    assignments = (points[members] @ points[centers].T).argmax(axis=1)
    for index in np.unique(assignments):
        cluster = members[assignments == index]
        for part in np.array_split(
            cluster, 2 if 2 * len(cluster) > len(members) else 1
        ):
            yield part, centers[index]

"""Voronoi partitioning, which keeps natural clusters together where ``KDPartitioner`` would split them.

A sample is partitioned with k-means, and oversized partitions are split recursively. A point belongs to the region of
its nearest centre, so its distance to the hyperplane bisecting two centres is a lower bound on its distance to any
member of the other region. As with the k-d tree, an unrepresentative sample affects performance but never the result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from aislewise.operators.spatial import arrays
from aislewise.operators.spatial.boundaries import KDPartitioner, is_within_radius

SAMPLE_PER_REGION = 256
MAX_BRANCHES = 12
# Split a region again once it reaches this multiple of the size limit.
OVERSIZE_FACTOR = 1.5
# Drop a centre whose cluster is smaller than this fraction of the average region size.
UNDERSIZE_FACTOR = 1 / 16
STARTS, STEPS = 3, 15


@dataclass(frozen=True)
class VoronoiPartitioner:
    """A hierarchical k-means tree in which each entry of ``splits`` holds a node's centres and their child node ids.

    Node ids and methods follow the same conventions as ``KDPartitioner``.
    """

    splits: list[tuple[np.ndarray, list[int]]]
    root: int
    cell_count: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_regions: float, max_fraction: float
    ) -> VoronoiPartitioner:
        """Fit about ``num_regions`` regions to a randomly ordered sample of distinct points with no missing values.

        Region sizes follow the natural clusters and may be uneven, up to about ``max_fraction`` of the points each.
        """
        splits = []
        cell_ids = itertools.count()
        mean_size = max(len(sample) / num_regions, 1)

        def build_subtree(points: np.ndarray) -> int:
            if len(points) >= max(
                min(OVERSIZE_FACTOR * max_fraction, 1) * len(sample),
                OVERSIZE_FACTOR * mean_size,
            ):
                centres = _fit_centres(
                    points,
                    min(round(len(points) / mean_size), MAX_BRANCHES),
                    UNDERSIZE_FACTOR * mean_size,
                )
                clusters = arrays.group_by_key(
                    points, arrays.nearest_centre(points, centres)
                )
                if len(clusters) > 1:
                    splits.append(
                        (
                            centres[list(clusters)],
                            [build_subtree(cluster) for cluster in clusters.values()],
                        )
                    )
                    return len(splits) - 1
            return ~next(cell_ids)

        root = build_subtree(sample)
        return cls(splits, root, next(cell_ids))

    def locate(self, points: np.ndarray) -> np.ndarray:
        nodes = np.full(len(points), self.root)
        while len(rows := np.flatnonzero(nodes >= 0)):
            for node, node_rows in arrays.group_by_key(rows, nodes[rows]).items():
                centres, children = self.splits[node]
                nodes[node_rows] = np.take(
                    children, arrays.nearest_centre(points[node_rows], centres)
                )
        return (~nodes).astype(np.int32)

    def least_by_place(self, cell_values: np.ndarray) -> np.ndarray:
        min_by_node = np.concatenate(
            [np.zeros(len(self.splits), cell_values.dtype), cell_values[::-1]]
        )
        for node, (_, children) in enumerate(self.splits):
            min_by_node[node] = min_by_node[children].min()
        return min_by_node

    visits = KDPartitioner.visits

    def visitors(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        home_cells: np.ndarray,
        node_filter: (
            Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None
        ) = None,
        nearest_first: bool = False,
    ) -> Iterator[tuple[int, np.ndarray]]:
        stack = [
            (self.root, np.arange(len(points), dtype=np.int32), np.zeros(len(points)))
        ]
        while stack:
            node, rows, min_sq_distances = stack.pop()
            should_visit = is_within_radius(min_sq_distances, radii[rows])
            if node_filter:
                should_visit &= node_filter(
                    rows, np.full(len(rows), node), min_sq_distances
                )
            if node < 0:
                should_visit &= home_cells[rows] != ~node
            rows = rows[should_visit]
            min_sq_distances = min_sq_distances[should_visit]
            if not len(rows):
                continue
            if node < 0:
                yield ~node, rows
                continue
            centres, children = self.splits[node]
            child_sq_distances = np.fmax(
                min_sq_distances,
                np.square(_distances_to_regions(points[rows], centres)),
            )
            branches = list(zip(children, itertools.repeat(rows), child_sq_distances))
            stack += (
                sorted(branches, key=lambda branch: -branch[2].sum())
                if nearest_first
                else branches
            )


def _distances_to_regions(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return, for each centre, a lower bound on each point's distance to its region, allowing for rounding error."""
    sq_distances = np.array(
        [arrays.squared_norms(points - centre) for centre in centres]
    )
    excess = np.fmax(
        sq_distances * (1 - 10 * arrays.RELATIVE_ERROR) - sq_distances.min(axis=0), 0
    )
    centre_distances = arrays.distances(centres[:, None], centres)[
        :, sq_distances.argmin(axis=0)
    ]
    return np.divide(
        excess,
        2 * centre_distances,
        out=np.zeros(excess.shape),
        where=centre_distances > 0,
    )


def _fit_centres(
    points: np.ndarray, num_centres: int, min_cluster_size: float
) -> np.ndarray:
    """Return the centres of the best of several k-means runs, dropping clusters smaller than ``min_cluster_size``.

    Falls back to the first ``num_centres`` points if no run retains at least two centres.
    """
    best_centres = points[:num_centres]
    best_inertia = np.inf
    for start in range(0, min(STARTS * num_centres, len(points)), num_centres):
        centres = points[start : start + num_centres]
        for _ in range(STEPS):
            assignments = arrays.nearest_centre(points, centres)
            _, labels, sizes = np.unique(
                assignments, return_inverse=True, return_counts=True
            )
            centres = arrays.sum_by_label(labels, points, len(sizes)) / sizes[:, None]
        inertia = arrays.squared_norms(points - centres[labels]).sum()
        valid_centres = centres[sizes >= min_cluster_size]
        if inertia < best_inertia and len(valid_centres) > 1:
            best_centres = valid_centres
            best_inertia = inertia
    return best_centres

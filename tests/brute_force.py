"""Brute-force reference implementations using full pairwise distance matrices. Rows are sorted by ascending id."""

from collections import Counter
from itertools import combinations

import numpy as np


def distance_matrix(points: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
    others = points if others is None else others
    return np.array(
        [np.sqrt(np.square(point - others).sum(axis=1)) for point in points]
    )


def relabel_by_first_appearance(labels) -> np.ndarray:
    """Renumber cluster labels from 0 in order of first appearance."""
    label_ids = {}
    return np.array([label_ids.setdefault(label, len(label_ids)) for label in labels])


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return np.square(
        points
        - cluster_means(points, labels)[np.unique(labels, return_inverse=True)[1]]
    ).sum()


def nearest_neighbours(points: np.ndarray, k: int) -> np.ndarray:
    distances = distance_matrix(points).round(9)
    np.fill_diagonal(distances, -1)
    return distances.argsort(axis=1, kind="stable")[:, 1 : k + 1]


def dbscan(
    points: np.ndarray, eps: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster labels and a boolean mask of core points."""
    within_eps = distance_matrix(points) <= eps
    is_core = within_eps.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        label = labels.max() + 1
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            reached = within_eps[frontier].any(axis=0) & (labels < 0)
            labels[reached] = label
            frontier = np.flatnonzero(reached & is_core)
    return labels, is_core


def density_hierarchy(points: np.ndarray, min_points: int) -> np.ndarray:
    """Return, per point, the smallest radius at which it is not noise, its core distance and its ``first_merges``."""
    distances = distance_matrix(points).round(9)
    core_distances = np.sort(distances)[:, min_points - 1]
    reachability = np.maximum(distances, core_distances)
    return np.column_stack(
        [
            reachability.min(axis=1),
            core_distances,
            first_merges(np.maximum(reachability, core_distances[:, None])),
        ]
    )


def first_merges(heights: np.ndarray) -> np.ndarray:
    """Return, per node, the minimum height that connects it to a lower index, and the lowest index then reachable."""
    merges = np.full((len(heights), 2), np.nan)
    component_ids = np.arange(len(heights))
    for height in np.unique(mst_heights(heights)):
        for a, b in (
            zip(*np.divmod(np.flatnonzero(heights == height), len(heights)))
            if height < np.inf
            else []
        ):
            component_ids[component_ids == max(component_ids[a], component_ids[b])] = (
                min(component_ids[a], component_ids[b])
            )
        newly_merged = np.isnan(merges[:, 0]) & (
            component_ids < np.arange(len(heights))
        )
        merges[newly_merged, 0], merges[newly_merged, 1] = (
            height,
            component_ids[newly_merged],
        )
    return merges


def mst_heights(heights: np.ndarray) -> np.ndarray:
    """Return sorted minimum spanning tree edge heights (Prim's algorithm), with inf between disconnected components."""
    unvisited = np.arange(1, len(heights))
    min_heights = heights[0]
    edge_heights = []
    while len(unvisited):
        node = unvisited[min_heights[unvisited].argmin()]
        edge_heights.append(min_heights[node])
        unvisited = unvisited[unvisited != node]
        min_heights = np.minimum(min_heights, heights[node])
    return np.sort(edge_heights)


def ward_linkage(points: np.ndarray) -> list[tuple[int, int, float, int]]:
    """Return ``(left node, right node, height, size)`` per merge, picking the lowest-cost pair (the first on ties)."""
    count = len(points)
    means = points.astype(float)
    sizes = np.ones(count, dtype=int)
    nodes = list(range(count))
    heights = distance_matrix(points) + np.diag(np.full(count, np.inf))
    min_heights, merges = heights.min(axis=1), []
    for step in range(count - 1):
        a = min_heights.argmin()
        b = heights[a].argmin()
        merges.append(
            (
                *sorted((nodes[a], nodes[b])),
                float(heights[a, b]),
                int(sizes[a] + sizes[b]),
            )
        )
        is_stale = (sizes > 0) & (
            (heights[a] == min_heights) | (heights[b] == min_heights)
        )
        means[a] += (means[b] - means[a]) * sizes[b] / (sizes[a] + sizes[b])
        sizes[a], sizes[b], nodes[a] = sizes[a] + sizes[b], 0, count + step
        new_heights = distance_matrix(means[[a]], means)[0] * np.sqrt(
            2 * sizes[a] * sizes / (sizes[a] + sizes)
        )
        heights[a] = heights[:, a] = np.where(sizes > 0, new_heights, np.inf)
        heights[b] = heights[:, b] = heights[a, a] = np.inf
        min_heights = np.minimum(min_heights, heights[a])
        min_heights[is_stale] = heights[is_stale].min(axis=1)
    return merges


def cut(linkage: list[tuple], num_clusters: int) -> np.ndarray:
    count = len(linkage) + 1
    labels = np.arange(count)
    for step, (left, right, *_) in enumerate(linkage[: max(count - num_clusters, 0)]):
        labels[(labels == left) | (labels == right)] = count + step
    return relabel_by_first_appearance(labels)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = []
    for label, distances in zip(labels, distance_matrix(points)):
        totals = np.bincount(labels, distances)
        a = totals[label] / max(sizes[label] - 1, 1)
        b = np.delete(totals / sizes, label).min()
        scores.append(
            (b - a) / max(a, b) if sizes[label] > 1 and max(a, b) > 0 else 0.0
        )
    return np.array(scores)


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    adjacency = np.zeros((len(points), len(points)))
    np.put_along_axis(adjacency, nearest_neighbours(points, k), 0.5, axis=1)
    return adjacency + adjacency.T


def gaussian_graph(points: np.ndarray) -> np.ndarray:
    return np.exp(-np.square(distance_matrix(points))) - np.eye(len(points))


def excess_cut(graph: np.ndarray, labels: np.ndarray) -> float:
    """Return the normalised cut minus its lower bound, the sum of the Laplacian's smallest eigenvalues."""
    degrees = graph.sum(axis=1)
    cluster_masks = [labels == label for label in np.unique(labels)]
    eigenvalues = np.linalg.eigvalsh(
        np.eye(len(graph)) - graph / np.sqrt(np.outer(degrees, degrees))
    )
    cuts = [graph[mask][:, ~mask].sum() / degrees[mask].sum() for mask in cluster_masks]
    return sum(cuts) - eigenvalues[: len(cluster_masks)].sum()


def trustworthiness(points: np.ndarray, embedding: np.ndarray, k: int) -> float:
    count = len(points)
    ranks = np.zeros((count, count), dtype=int)
    np.put_along_axis(
        ranks, nearest_neighbours(points, count), np.arange(1, count), axis=1
    )
    rank_penalty = np.maximum(
        np.take_along_axis(ranks, nearest_neighbours(embedding, k), axis=1) - k, 0
    ).sum()
    return 1 - 2 * rank_penalty / (k * count * (2 * count - 3 * k - 1))


def min_max_scale(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    data_min = np.nanmin(reference, axis=0)
    data_range = np.nanmax(reference, axis=0) - np.nanmin(reference, axis=0)
    return (values - data_min) / np.where(data_range == 0, 1, data_range)


def donor_distances(row: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Return the RMS difference to each donor over features present in both rows, or inf if there are none."""
    squared_diffs = np.square(donors - row)
    num_shared = np.count_nonzero(~np.isnan(squared_diffs), axis=1)
    return np.where(
        num_shared > 0,
        np.sqrt(np.nansum(squared_diffs, axis=1) / np.maximum(num_shared, 1)),
        np.inf,
    )


def knn_impute(values: np.ndarray, donors: np.ndarray, k: int) -> np.ndarray:
    imputed = values.copy()
    scaled = min_max_scale(values, donors)
    scaled_donors = min_max_scale(donors, donors)
    for row, feature in np.argwhere(np.isnan(values)):
        distances = donor_distances(scaled[row], scaled_donors).round(9)
        eligible = np.flatnonzero(
            np.isfinite(distances) & ~np.isnan(donors[:, feature])
        )
        nearest = eligible[distances[eligible].argsort(kind="stable")[:k]]
        imputed[row, feature] = (
            donors[nearest, feature].mean()
            if len(nearest)
            else np.nanmean(donors[:, feature])
        )
    return imputed


def adjusted_rand(labels_a, labels_b) -> float:
    def count_pairs(labels) -> int:
        return sum(size * (size - 1) // 2 for size in Counter(labels).values())

    expected = (
        count_pairs(labels_a) * count_pairs(labels_b) / count_pairs([0] * len(labels_a))
    )
    return (count_pairs(zip(labels_a, labels_b)) - expected) / (
        (count_pairs(labels_a) + count_pairs(labels_b)) / 2 - expected
    )


def itemset_counts(baskets) -> Counter:
    return Counter(
        itemset
        for items in baskets
        for size in range(len(items))
        for itemset in combinations(sorted(items), size + 1)
    )

"""Multidimensional range partitioning with a k-d tree.

Like ``repartitionByRange``, this derives its boundaries from a sample. They split space into axis-aligned *cells*, and
a query point only has to visit the cells whose bounding box is within its search radius. Every point lies inside the
bounding box of its cell, so a poor sample hurts performance but never changes a result.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np

SAMPLE_PER_CELL = 32
SAMPLE_PER_SPLIT = 512
# Number of cells that share one overflow cell for the few points that fall on neither side of a split.
CELLS_PER_SPARE_CELL = 16
# The gap between two repeated values may contain this fraction of the points on either side of the best split position.
OUTLIER_FRACTION = 1 / 24
# Values within this fraction of that gap count as duplicates, since a mean of equal values has rounding error.
DUPLICATE_TOLERANCE = 1e-9

_NO_NODE = np.iinfo(np.int32).min


@dataclass(frozen=True)
class KDPartitioner:
    """A k-d tree of splits (``cuts``). A node id is a split index or, for a leaf, the bitwise complement of a cell id.

    A split divides the range from ``low`` to ``high`` along one ``dimension``. Its three ``sides`` are the child nodes
    for values at most ``up_to``, values at least ``from``, and overflow points, whose coordinate is missing or lies in
    between. The split gives no bounds for overflow points, so every search that reaches it also visits node ``aside``.
    """

    cuts: np.ndarray
    root: int
    cell_count: int

    @classmethod
    def fit(cls, sample: np.ndarray, allow_nan: bool = False) -> KDPartitioner:
        """Fit a tree with about ``SAMPLE_PER_CELL`` sampled points per cell. NaN coordinates require ``allow_nan``."""
        splits, cell_ids = [], itertools.count()

        def build_subtree(
            points: np.ndarray,
            bounds: dict[int, tuple[float, float]],
            shared_leaf: int | None,
        ) -> int:
            split = (
                _find_best_split(points, allow_nan)
                if len(points) > 1.5 * SAMPLE_PER_CELL
                else None
            )
            if split is None:
                return ~next(cell_ids)
            dim, left_max, right_min = split
            values, (low, high) = points[:, dim], bounds.get(dim, (-np.inf, np.inf))
            parts = [
                points[_split_side(values, left_max, right_min) == side]
                for side in range(3)
            ]
            overflow, extra_node = shared_leaf, _NO_NODE
            if len(parts[2]) >= SAMPLE_PER_CELL / 2:
                overflow = extra_node = build_subtree(parts[2], bounds, shared_leaf)
            elif shared_leaf is None and (
                allow_nan or right_min > np.nextafter(left_max, np.inf)
            ):
                overflow = extra_node = ~next(cell_ids)
                shared_leaf = (
                    overflow
                    if len(points) <= CELLS_PER_SPARE_CELL * SAMPLE_PER_CELL
                    else None
                )
            left = build_subtree(parts[0], bounds | {dim: (low, left_max)}, shared_leaf)
            right = build_subtree(
                parts[1], bounds | {dim: (right_min, high)}, shared_leaf
            )
            children = left, right, left if overflow is None else overflow
            splits.append(
                (
                    dim,
                    low,
                    left_max,
                    right_min,
                    high,
                    children,
                    extra_node,
                    _fallback_sides(parts) if allow_nan else 0,
                )
            )
            return len(splits) - 1

        root = build_subtree(sample, {}, None)
        fields = [
            ("dimension", int),
            *[(name, float) for name in ("low", "up_to", "from", "high")],
            ("sides", int, 3),
            ("aside", int),
            ("detours", np.int8, (3, sample.shape[1])),
        ]
        return cls(np.array(splits, np.dtype(fields, align=True)), root, next(cell_ids))

    def divided(self, subtrees: Mapping[int, KDPartitioner]) -> KDPartitioner:
        """Return a copy with the given cells subdivided, each by a subtree fitted to that cell's points."""
        splits = []
        leaves = ~np.arange(self.cell_count)
        split_count = 0
        cell_count = self.cell_count
        for cell, subtree in sorted(subtrees.items()):
            cell_ids = np.append(cell, cell_count + np.arange(subtree.cell_count - 1))
            subtree_splits, leaves[cell] = subtree._renumbered(split_count, ~cell_ids)
            splits.append(subtree_splits)
            split_count = split_count + len(subtree_splits)
            cell_count = cell_count + subtree.cell_count - 1
        top_splits, root = self._renumbered(split_count, leaves)
        return KDPartitioner(
            _with_split_bounds(
                np.concatenate([*splits, top_splits], dtype=top_splits.dtype), root, {}
            ),
            root,
            cell_count,
        )

    def enclosed(self, low: np.ndarray, high: np.ndarray) -> KDPartitioner:
        """Return a copy with cell bounds clipped to a bounding box, which must contain all points."""
        bounds = dict(enumerate(zip(low, high)))
        return KDPartitioner(
            _with_split_bounds(self.cuts.copy(), self.root, bounds),
            self.root,
            self.cell_count,
        )

    def locate(
        self,
        points: np.ndarray,
        required_dims: np.ndarray | None = None,
        together: bool = False,
    ) -> np.ndarray:
        """Return each point's cell or, given one required dimension per point, a nearby cell with values for it.

        With ``together``, a point first follows the fallback branch triggered by any of its missing dimensions, which
        co-locates its lookups. This saves cell visits, but a lookup may then start so far away that an exact search
        would have to visit nearly every cell.
        """
        splits = self.cuts
        nodes = np.full(len(points), self.root)
        while len(rows := np.flatnonzero(nodes >= 0)):
            idx = nodes[rows]
            side = _split_side(
                points[rows, splits["dimension"][idx]],
                splits["up_to"][idx],
                splits["from"][idx],
            )
            if required_dims is not None:
                if together:
                    reroute = (
                        splits["detours"][idx, side] != side[:, None]
                    ) & np.isnan(points[rows])
                    side = np.where(
                        reroute.any(axis=1),
                        splits["detours"][idx, side, reroute.argmax(axis=1)],
                        side,
                    )
                side = splits["detours"][idx, side, required_dims[rows]]
            nodes[rows] = splits["sides"][idx, side]
        return (~nodes).astype(np.int32)

    def least_by_place(self, per_cell: np.ndarray) -> np.ndarray:
        """Return the minimum ``per_cell`` value in each node's subtree, as an array indexed by node id."""
        minima = np.concatenate(
            [
                np.zeros((len(self.cuts), *per_cell.shape[1:]), per_cell.dtype),
                per_cell[::-1],
            ]
        )
        for node, children in enumerate(self.cuts["sides"]):
            minima[node] = minima[children].min(axis=0)
        return minima

    def visits(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        home: np.ndarray,
        should_visit: (
            Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None
        ) = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(rows, cells)`` for the cells within each point's radius, excluding its own (``home``) cell.

        A NaN radius matches no cells. ``should_visit(rows, nodes, squared_distances)`` can prune entire subtrees.
        """
        rows_by_cell = dict(self.visitors(points, radii, home, should_visit))
        cells = np.array(list(rows_by_cell), np.int32).repeat(
            [len(rows) for rows in rows_by_cell.values()]
        )
        return np.concatenate([np.empty(0, np.int32), *rows_by_cell.values()]), cells

    def visitors(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        home: np.ndarray,
        should_visit: (
            Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] | None
        ) = None,
        outset: np.ndarray | None = None,
        nearest_first: bool = False,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the result of ``visits`` lazily as ``(cell, rows)``. Shrinking ``radii`` mid-iteration takes effect.

        ``outset`` is each point's squared distance to the bounding box passed to ``enclosed``. With
        ``nearest_first``, the child with the smaller total squared distance to the points is traversed first.
        """
        outset = np.zeros(len(points)) if outset is None else outset
        stack = [(self.root, np.arange(len(points), dtype=np.int32), outset)]
        splits = self.cuts[
            ["dimension", "low", "up_to", "from", "high", "sides", "aside"]
        ]
        while stack:
            node, rows, sq_dists = stack.pop()
            active = is_within_radius(sq_dists, radii[rows])
            if should_visit:
                active &= should_visit(rows, np.full(len(rows), node), sq_dists)
            if node < 0:
                active &= home[rows] != ~node
            rows, sq_dists = rows[active], sq_dists[active]
            if not len(rows):
                continue
            if node < 0:
                yield int(~node), rows
                continue
            dim, low, left_max, right_min, high, (left, right, _), extra_node = splits[
                node
            ].item()
            values = points[rows, dim]
            # Along this dimension, replace the squared distance to the parent's range with that to each child's.
            parent_dist = np.fmax(np.fmax(low - values, values - high), 0)
            for child, offset in (
                (left, values - left_max),
                (right, right_min - values),
            ):
                stack.append(
                    (
                        child,
                        rows,
                        sq_dists
                        + (
                            np.square(np.fmax(offset, parent_dist))
                            - np.square(parent_dist)
                        ),
                    )
                )
            if nearest_first:
                stack[-2:] = sorted(stack[-2:], key=lambda entry: -entry[2].sum())
            if extra_node != _NO_NODE:
                stack.append((extra_node, rows, sq_dists))

    def _renumbered(self, offset: int, leaves: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the splits and root, with split ids shifted by ``offset`` and cells remapped to ``leaves``."""
        splits = self.cuts.copy()
        node_map = np.concatenate([offset + np.arange(len(self.cuts)), leaves[::-1]])
        has_extra = splits["aside"] != _NO_NODE
        splits["sides"], splits["aside"][has_extra] = (
            node_map[splits["sides"]],
            node_map[splits["aside"][has_extra]],
        )
        return splits, int(node_map[self.root])


def is_within_radius(squared_distances: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return whether each distance to a box is within its radius, allowing for rounding; false for a NaN radius."""
    return squared_distances <= np.square(radii) * (1 + 1e-9)


def _with_split_bounds(
    splits: np.ndarray, root: int, bounds: dict[int, tuple[float, float]]
) -> np.ndarray:
    """Set each split's ``low`` and ``high`` in place to the bounds inherited from its ancestors."""
    stack = [(root, bounds)]
    while stack:
        node, bounds = stack.pop()
        if node >= 0:
            split = splits[node]
            dim = splits["dimension"][node]
            split["low"], split["high"] = low, high = bounds.get(dim, (-np.inf, np.inf))
            left = bounds | {dim: (low, split["up_to"])}
            right = bounds | {dim: (split["from"], high)}
            stack += [
                (split["sides"][0], left),
                (split["sides"][1], right),
                (split["aside"], bounds),
            ]
    return splits


def _split_side(
    values: np.ndarray, left_max: np.ndarray | float, right_min: np.ndarray | float
) -> np.ndarray:
    return np.where(values <= left_max, 0, np.where(values >= right_min, 1, 2))


def _find_best_split(
    points: np.ndarray, allow_nan: bool
) -> tuple[int, float, float] | None:
    """Find the reasonably balanced split with the largest variance reduction, which tends to separate natural clusters.

    The gap between two repeated values is assigned to neither side, so a count or binary feature separates the children
    by a full step. Without ``allow_nan``, the gap may contain a few outliers, such as imputed values or cluster means.
    """
    ordered = np.sort(points[:: len(points) // SAMPLE_PER_SPLIT + 1], axis=0)
    n_valid = np.count_nonzero(~np.isnan(ordered), axis=0)
    n_left = np.arange(1, len(ordered))[:, None]
    n_right = n_valid - n_left
    smaller_side = np.where(ordered[:-1] < ordered[1:], np.minimum(n_left, n_right), 0)
    if not smaller_side.any():
        return None
    balanced = smaller_side >= min(
        max(len(ordered) // 8, SAMPLE_PER_CELL // 2), smaller_side.max()
    )
    centred = np.nan_to_num(
        ordered - np.nansum(ordered, axis=0) / np.maximum(n_valid, 1)
    )
    gain = (
        np.square(centred.cumsum(axis=0)[:-1])
        / np.maximum(n_left * n_right, 1)
        * (n_valid / len(ordered)) ** 3
    )
    position, dim = np.unravel_index(np.where(balanced, gain, -1).argmax(), gain.shape)
    outlier_fraction, rel_tol = (
        (0, 0) if allow_nan else (OUTLIER_FRACTION, DUPLICATE_TOLERANCE)
    )
    values = ordered[: n_valid[dim], dim]
    max_outliers = int(outlier_fraction * n_valid[dim])
    lower, upper = values.take(
        [position - max_outliers, position + 1 + max_outliers], mode="clip"
    )
    abs_tol = rel_tol * (upper - lower)
    if min(
        np.count_nonzero(np.abs(values - value) <= abs_tol) for value in (lower, upper)
    ) > max(max_outliers, 2):
        return int(dim), lower + abs_tol, upper - abs_tol
    lower, upper = values[position : position + 2]
    midpoint = min((lower + upper) / 2, np.nextafter(upper, lower))
    return int(dim), midpoint, np.nextafter(midpoint, upper)


def _fallback_sides(parts: list[np.ndarray]) -> np.ndarray:
    """Map each (side, dimension) to that side if it has enough non-NaN values, otherwise to the side with the most."""
    n_valid = np.array([np.count_nonzero(~np.isnan(part), axis=0) for part in parts])
    min_valid = np.minimum(n_valid.max(axis=0), SAMPLE_PER_CELL // 4)
    return np.where(
        n_valid >= min_valid, np.arange(len(parts))[:, None], n_valid.argmax(axis=0)
    )

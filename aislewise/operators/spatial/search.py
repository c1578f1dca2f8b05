"""The task-local part of a nearest-neighbour join: matching queries against members, the points being searched."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa

from aislewise.operators.spatial import arrays
from aislewise.operators.spatial.boundaries import (
    SAMPLE_PER_CELL,
    KDPartitioner,
    is_within_radius,
)

# Distances equal to this many decimals count as tied, so ties are broken by id rather than by floating-point noise.
TIE_DECIMALS = 9
TIE_WIDTH = 2 * 10.0**-TIE_DECIMALS

LEAF_SIZE = 512
# With fewer queries than this, splitting the members into leaves costs more than it saves.
MIN_INDEXED_QUERIES = 128
# Queries are processed in batches of about this many matches, which bounds the candidates a task holds in memory.
MATCHES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class PointBlock:
    """Rows of a point table as arrays, with optional cluster ``sizes`` or per-query missing feature indices (``gaps``)."""

    ids: np.ndarray
    points: np.ndarray
    sizes: np.ndarray | None = None
    gaps: np.ndarray | None = None

    @classmethod
    def of(cls, table: pa.Table) -> PointBlock:
        sizes = table["size"].to_numpy() if "size" in table.column_names else None
        return cls(table["id"].to_numpy(), arrays.as_matrix(table["point"]), sizes)

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: np.ndarray) -> PointBlock:
        return PointBlock(
            *(
                None if column is None else column.take(rows, axis=0)
                for column in vars(self).values()
            )
        )


class Pairs(NamedTuple):
    """Query indices (``rows``), member indices (``columns``) and the distance of each pair."""

    rows: np.ndarray
    columns: np.ndarray
    distances: np.ndarray


_NO_PAIRS = Pairs(np.empty(0, dtype=int), np.empty(0, dtype=int), np.empty(0))


class LeafIndex:
    """A k-d tree that splits a task's members into small leaves, so a query can prune most of them.

    If ``tight``, leaves are clipped to the members' bounding box, which improves pruning for distant queries.
    A search can cache per-leaf data in ``prepared``, using plain types only.
    """

    def __init__(
        self,
        members: np.ndarray,
        query_count: int,
        incomplete: bool = False,
        tight: bool = True,
    ):
        sample = (
            members[:: LEAF_SIZE // SAMPLE_PER_CELL]
            if query_count >= MIN_INDEXED_QUERIES
            else members[:0]
        )
        low, high = (
            (members.min(axis=0), members.max(axis=0))
            if tight
            else np.full((2, members.shape[1]), np.nan)
        )
        # A dimension is unbounded if any member has a missing value in it.
        self._low = np.fmax(low, -np.inf)
        self._high = np.fmin(high, np.inf)
        self.boundaries = KDPartitioner.fit(sample, incomplete).enclosed(
            self._low, self._high
        )
        self.members = arrays.group_by_key(
            np.arange(len(members)), self.boundaries.locate(members)
        )
        self._lacking = np.isnan(members)
        self.prepared: dict[int, dict] = {}

    def to_state(self) -> dict:
        """Return the index as plain types, so a process can deserialize it without this library installed."""
        return vars(self) | {"boundaries": vars(self.boundaries)}

    @classmethod
    def from_state(cls, state: dict) -> LeafIndex:
        index = cls.__new__(cls)
        vars(index).update(state, boundaries=KDPartitioner(**state["boundaries"]))
        return index

    def outset(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to the members' bounding box."""
        return arrays.squared_box_distances(points, self._low, self._high)

    def meetings(
        self, rows: np.ndarray, leaf_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group query rows by leaf and yield them in chunks, each with the leaf's member rows."""
        return self.receive(arrays.group_by_key(rows, leaf_ids).items())

    def receive(
        self,
        queries_by_leaf: Iterable[tuple[int, np.ndarray]],
        required_features: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(query_rows, member_rows)`` chunks for queries grouped by leaf, as from ``KDPartitioner.visitors``.

        A query skips a leaf if all of the leaf's members are missing its feature in ``required_features``.
        """
        for leaf, query_rows in queries_by_leaf:
            if (members := self.members.get(leaf)) is None:
                continue
            if required_features is not None:
                query_rows = query_rows[
                    ~self._lacking[members].all(axis=0)[required_features[query_rows]]
                ]
            for chunk in arrays.iter_chunk_slices(
                len(query_rows), max(len(members), LEAF_SIZE) // 8
            ):
                yield query_rows[chunk], members


# Groups of member row indices, each with its own leaf index.
IndexLayers = list[tuple[np.ndarray, LeafIndex]]


@dataclass(frozen=True)
class NearestNeighbourSearch:
    """A search for the ``k`` nearest members by Euclidean distance, with ties broken by id. Subclasses use other metrics.

    Members beyond ``radius`` are excluded. A query stops early once it has any ``k`` members closer than
    ``good_enough``. A ``slack`` above 0 makes the search approximate by pruning boxes that offer little improvement:
    the k-th distance found is then at most ``1 + slack`` times the true one.
    """

    k: int
    radius: float = math.inf
    good_enough: float = -math.inf
    slack: float = 0.0
    rounded: bool = True

    incomplete: ClassVar[bool] = False

    def __post_init__(self):
        if self.k < 1 or self.slack < 0:
            raise ValueError(
                "A search needs at least one neighbour and a slack of at least 0"
            )

    @property
    def is_exact(self) -> bool:
        """Whether the search has no slack.

        Only an exact search tightens its bounding boxes and search radii; an approximate one would lose more neighbours.
        """
        return not self.slack

    def distances(self, queries: PointBlock, members: PointBlock) -> np.ndarray:
        """Return the exact distances between corresponding rows. NaN excludes a pair."""
        return arrays.distances(queries.points, members.points)

    def factors(
        self, queries: PointBlock, members: PointBlock, upper_bounds: np.ndarray
    ) -> arrays.Factors:
        """Return factors whose products sum to at most 0 for every pair within the query's upper bound.

        For Euclidean distance, the sum is ``|x|^2 - 2xy + |y|^2 - upper_bound^2``.
        """
        query_points = queries.points - members.points[0]
        member_points = members.points - members.points[0]
        margin = arrays.single_precision_margin(query_points.shape[1] + 3)
        return [
            (query_points, -2 * member_points),
            (
                arrays.squared_norms(query_points) * margin
                - np.square(upper_bounds) / margin,
                np.ones(len(member_points)),
            ),
            (np.ones(len(query_points)), arrays.squared_norms(member_points) * margin),
        ]

    def stretch(self, queries: PointBlock) -> np.ndarray | float:
        """Return the maximum Euclidean distance per unit of this metric, or NaN for a query that cannot match."""
        return 1.0

    def rank(self, distances: np.ndarray) -> np.ndarray:
        """Return the distances used for ordering, rounded to ``TIE_DECIMALS`` if ``rounded`` is set."""
        return distances.round(TIE_DECIMALS) if self.rounded else distances

    def reach(self, queries: PointBlock, upper_bounds: np.ndarray) -> np.ndarray:
        """Return each query's current Euclidean search radius, or NaN if its search is finished."""
        radii = (upper_bounds + TIE_WIDTH) * self.stretch(queries) / (1 + self.slack)
        cannot_improve = (upper_bounds == 0) & (self.slack > 0)
        return np.where(
            (upper_bounds < self.good_enough) | cannot_improve, np.nan, radii
        )

    def layers(self, members: PointBlock) -> list[np.ndarray]:
        """Split the member row indices into layers that are searched in sequence, each with its own search radius."""
        return [np.arange(len(members))]

    def share_of_reach(
        self, queries: PointBlock, members: PointBlock, layer: np.ndarray
    ) -> np.ndarray | float:
        """Return the fraction of each query's search radius that applies to the given layer."""
        return 1.0

    def patched(self, members: PointBlock, query_count: int) -> IndexLayers:
        """Build a ``LeafIndex`` for each layer of members, to serve about ``query_count`` queries."""
        return [
            (
                layer,
                LeafIndex(
                    members.points[layer],
                    query_count,
                    self.incomplete,
                    tight=self.is_exact,
                ),
            )
            for layer in self.layers(members)
        ]

    def among(
        self,
        queries: PointBlock,
        members: PointBlock,
        upper_bounds: np.ndarray | None = None,
        layers: IndexLayers | None = None,
    ) -> tuple[Pairs, np.ndarray]:
        """Return each query's sorted nearest members within its upper bound, and the bounds tightened to the k-th rank.

        Pass ``layers`` to reuse indexes already built by ``patched``.
        """
        upper_bounds = np.full(
            len(queries),
            self.radius if upper_bounds is None else upper_bounds,
            dtype=float,
        )
        results = [_NO_PAIRS]
        if len(queries) and len(members):
            layers = layers or self.patched(members, len(queries))
            # Batch nearby queries together so that each batch touches few leaves.
            home_leaves = layers[0][1].boundaries.locate(
                queries.points, queries.gaps, together=not self.is_exact
            )
            num_batches = min(
                math.ceil(self.k * len(queries) / MATCHES_PER_BATCH), len(queries)
            )
            for batch in np.array_split(
                home_leaves.argsort(kind="stable"), num_batches
            ):
                pairs, upper_bounds[batch] = self._take_turn(
                    queries[batch],
                    members,
                    layers,
                    home_leaves[batch],
                    upper_bounds[batch],
                )
                results.append(pairs._replace(rows=batch[pairs.rows]))
        order = np.concatenate([pairs.rows for pairs in results]).argsort(kind="stable")
        return (
            Pairs(*(np.concatenate(chunks)[order] for chunks in zip(*results))),
            upper_bounds,
        )

    def _take_turn(
        self,
        queries: PointBlock,
        members: PointBlock,
        layers: IndexLayers,
        home_leaves: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> tuple[Pairs, np.ndarray]:
        """Search one batch of queries: in each layer, the nearest leaf first, then the others within the search radius.

        ``home_leaves`` holds each query's nearest leaf in the first layer.
        """
        top_k = _NO_PAIRS
        max_pairs = max(2 * self.k * len(queries), MATCHES_PER_BATCH // 8)
        for layer_number, (layer, index) in enumerate(layers):
            home_leaves = (
                index.boundaries.locate(queries.points, queries.gaps)
                if layer_number
                else home_leaves
            )
            box_sq_distances = index.outset(queries.points)
            radius_fraction = self.share_of_reach(queries, members, layer)
            active_rows = np.flatnonzero(
                is_within_radius(
                    box_sq_distances,
                    self.reach(queries, upper_bounds) * radius_fraction,
                )
            )
            rows_to_estimate = (
                active_rows[upper_bounds[active_rows] >= self.radius]
                if self.is_exact
                else active_rows
            )
            for rows, columns in index.meetings(
                rows_to_estimate, home_leaves[rows_to_estimate]
            ):
                upper_bounds[rows] = np.fmin(
                    upper_bounds[rows],
                    self._guess(queries[rows], members[layer[columns]]),
                )

            radii = self.reach(queries, upper_bounds) * radius_fraction
            queries_by_leaf = index.boundaries.visitors(
                queries.points, radii, home_leaves, outset=box_sq_distances
            )
            for chunks in (
                index.meetings(active_rows, home_leaves[active_rows]),
                index.receive(queries_by_leaf, queries.gaps),
            ):
                candidates = (
                    self._within(queries, members, rows, layer[leaf_rows], upper_bounds)
                    for rows, leaf_rows in chunks
                )
                for batch in batch_candidates(candidates, max_pairs):
                    top_k = self._best([top_k, *batch], members, upper_bounds)
                    if self.is_exact:
                        radii[:] = self.reach(queries, upper_bounds) * radius_fraction
        return top_k, upper_bounds

    def _guess(self, queries: PointBlock, members: PointBlock) -> np.ndarray:
        """Return an upper bound on each query's k-th rank from its approximate nearest members, or NaN if too few match."""
        num_candidates = min(self.k + 1, len(members))
        if num_candidates < self.k:
            return np.full(len(queries), np.nan)
        scores = arrays.single_precision_products(
            self.factors(queries, members, np.zeros(len(queries)))
        )
        candidates = np.vstack(
            [
                chunk.argpartition(num_candidates - 1, axis=1)[:, :num_candidates]
                for _, chunk in scores
            ]
        )
        distances = self.distances(
            queries[np.arange(len(queries)).repeat(num_candidates)],
            members[candidates.ravel()],
        )
        return self.rank(
            np.sort(distances.reshape(-1, num_candidates), axis=1)[:, self.k - 1]
        )

    def _within(
        self,
        queries: PointBlock,
        members: PointBlock,
        rows: np.ndarray,
        columns: np.ndarray,
        upper_bounds: np.ndarray,
    ) -> Pairs:
        """Return all pairs of the given query ``rows`` and member ``columns`` that are within the upper bounds.

        Pairs are prefiltered with a single-precision matrix product before their exact distances are computed.
        """
        factors = self.factors(
            queries[rows], members[columns], upper_bounds[rows] + TIE_WIDTH
        )
        row_indices, column_indices = arrays.find_non_positive(
            arrays.single_precision_products(factors)
        )
        rows = rows[row_indices]
        columns = columns[column_indices]
        dimensions = members.points.shape[1]
        distances = arrays.apply_in_chunks(
            lambda i, j: self.distances(queries[i], members[j]),
            rows,
            columns,
            dimensions,
        )
        within_bound = self.rank(distances) <= upper_bounds[rows]
        return Pairs(rows[within_bound], columns[within_bound], distances[within_bound])

    def _best(
        self, candidates: list[Pairs], members: PointBlock, upper_bounds: np.ndarray
    ) -> Pairs:
        """Return each query's top ``k`` pairs, tightening ``upper_bounds`` in place for queries that have ``k``."""
        rows, columns, distances = map(np.concatenate, zip(*candidates))
        order = arrays.argsort_matches(rows, self.rank(distances), members.ids[columns])
        positions = (
            np.arange(len(order))
            - np.searchsorted(rows[order], np.arange(len(upper_bounds)))[rows[order]]
        )
        top_k = order[positions < self.k]
        kth = order[positions == self.k - 1]
        upper_bounds[rows[kth]] = self.rank(distances[kth])
        return Pairs(rows[top_k], columns[top_k], distances[top_k])


def batch_candidates(
    candidates: Iterable[Pairs], max_pairs: int
) -> Iterator[list[Pairs]]:
    """Yield the candidates in batches, flushing each batch as soon as it exceeds ``max_pairs`` pairs."""
    batch, num_pairs = [], 0
    for pairs in candidates:
        batch.append(pairs)
        if (num_pairs := num_pairs + len(pairs.rows)) > max_pairs:
            yield batch
            batch, num_pairs = [], 0
    if batch:
        yield batch

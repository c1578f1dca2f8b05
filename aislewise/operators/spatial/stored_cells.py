"""Exact search that shuffles each query once, regardless of how many cells are within its search radius.

In high dimensions, the number of candidate cells per query grows with the table, so replicating queries to each cell
would make the shuffle grow faster than the table. Instead, members are written partitioned by cell, and each task takes
a bounded share of the queries and reads their candidate cells one at a time. Matches found in one cell then shrink the
search radius for the next.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.spatial import arrays
from aislewise.operators.spatial.boundaries import is_within_radius
from aislewise.operators.spatial.cells import CellPartitioning
from aislewise.operators.spatial.search import (
    PointBlock,
    IndexLayers,
    NearestNeighbourSearch,
    Pairs,
    LeafIndex,
)
from aislewise.sources.task_tables import TaskTable, tasks_can_read

MATCH_DTYPE = np.dtype(
    [("rank", float), ("id", np.int64), ("cell", np.int32), ("value", float)],
    align=True,
)

_PACKED_CELL_SCHEMA = "members binary, low array<double>, high array<double>, summary array<bigint>, cell int"


@dataclass(frozen=True)
class StoredCells:
    """The file, bounding box and caller-defined summary of each non-empty cell."""

    cells: CellPartitioning
    search: NearestNeighbourSearch
    files: dict[int, TaskTable]
    boxes: dict[int, np.ndarray]
    summaries: dict[int, list[int]]

    @staticmethod
    def can_serve(spark: SparkSession, search: NearestNeighbourSearch) -> bool:
        """Return whether the search is exact and tasks can read the shared folder.

        An approximate search would lose more neighbours if its radius shrank from cell to cell.
        """
        return search.is_exact and tasks_can_read(spark)

    @classmethod
    def of(
        cls,
        members: DataFrame,
        cells: CellPartitioning,
        search: NearestNeighbourSearch,
        output_dir: str,
        summarise: Callable[[pa.Table], list[int]] = lambda _: [],
    ) -> StoredCells:
        """Index the members of each ``cell`` and write them, partitioned by cell, to a new folder that tasks can read."""

        def serialize_cell(cell_table: pa.Table) -> pa.Table:
            sorted_members = (
                cell_table.drop_columns("cell").sort_by("id").combine_chunks()
            )
            block = PointBlock.of(sorted_members)
            summary = np.array(summarise(sorted_members), np.int64)
            stats = {
                "low": block.points.min(axis=0),
                "high": block.points.max(axis=0),
                "summary": summary,
            }
            columns = {
                name: arrays.matrix_to_column(values[None])
                for name, values in stats.items()
            }
            layers = [
                (layer, index.to_state())
                for layer, index in search.patched(block, len(block))
            ]
            return pa.table(
                {
                    "members": [pickle.dumps((sorted_members, layers))],
                    **columns,
                    "cell": cell_table["cell"][:1],
                }
            )

        cells.group(members).applyInArrow(
            serialize_cell, _PACKED_CELL_SCHEMA
        ).write.partitionBy("cell").parquet(output_dir)
        cells_df = members.sparkSession.read.schema(_PACKED_CELL_SCHEMA).parquet(
            output_dir
        )
        cell_metadata = cells_df.selectExpr(
            "cell", "_metadata.file_path", "low", "high", "summary"
        ).collect()
        return cls(
            cells,
            search,
            {row.cell: TaskTable.at([row.file_path]) for row in cell_metadata},
            {row.cell: np.array([row.low, row.high]) for row in cell_metadata},
            {row.cell: row.summary for row in cell_metadata},
        )

    def read(self, cell: int) -> tuple[pa.Table, IndexLayers]:
        """Load a cell's members, sorted by id, and their leaf indexes."""
        (batch,) = self.files[cell].batches(["members"], 1)
        members, layers = pickle.loads(batch["members"][0].as_buffer())
        return members, [
            (layer, LeafIndex.from_state(state)) for layer, state in layers
        ]

    def nearest(
        self,
        queries: PointBlock,
        home_cells: np.ndarray,
        value_func: Callable[[PointBlock, pa.Table, Pairs], np.ndarray],
        node_filter: Callable[..., np.ndarray] | None = None,
        initial_bounds: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest members in order, as ``(rows, matches)``.

        Each match is a ``MATCH_DTYPE`` record whose ``value`` is computed by ``value_func``. The search starts in each
        query's own cell, given by ``home_cells``. If ``initial_bounds`` is provided, it skips that cell and searches
        the others only up to those distances. See ``KDPartitioner.visits`` for ``node_filter``.
        """
        search = self.search
        top_k = _TopKMatches(len(queries), self.search.k)
        upper_bounds = np.full(
            len(queries),
            search.radius if initial_bounds is None else initial_bounds,
            dtype=float,
        )
        radii = search.reach(queries, upper_bounds)

        def search_cell(cell: int, rows: np.ndarray) -> None:
            if cell not in self.files:
                return
            rows = rows[
                is_within_radius(
                    arrays.squared_box_distances(
                        queries.points[rows], *self.boxes[cell]
                    ),
                    radii[rows],
                )
            ]
            if not len(rows):
                return
            (member_table, layers), cell_queries = self.read(cell), queries[rows]
            members = PointBlock.of(member_table)
            pairs, _ = search.among(cell_queries, members, upper_bounds[rows], layers)
            matches = np.empty(len(pairs.rows), MATCH_DTYPE)
            matches["rank"], matches["id"] = (
                search.rank(pairs.distances),
                members.ids[pairs.columns],
            )
            matches["cell"], matches["value"] = cell, value_func(
                cell_queries, member_table, pairs
            )
            full_rows, kth_ranks = top_k.offer(rows[pairs.rows], matches)
            upper_bounds[full_rows], radii[full_rows] = kth_ranks, search.reach(
                queries[full_rows], kth_ranks
            )

        if initial_bounds is None:
            for cell, rows in arrays.group_by_key(
                np.arange(len(queries)), home_cells
            ).items():
                search_cell(cell, rows)
        queries_by_cell = self.cells.boundaries.visitors(
            queries.points, radii, home_cells, node_filter, nearest_first=True
        )
        for cell, rows in queries_by_cell:
            search_cell(cell, rows)
        return top_k.of(np.arange(len(queries)))


def as_structs(
    matches: np.ndarray, field_names: tuple[str, ...] = MATCH_DTYPE.names
) -> pa.StructArray:
    """Convert the given fields of the matches to an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [matches[name].copy() for name in field_names], field_names
    )


class _TopKMatches:
    """A buffer of up to ``k`` matches per query, ordered by rank and then by id."""

    def __init__(self, query_count: int, k: int):
        self._k = k
        self._matches = np.empty((query_count, 0), MATCH_DTYPE)
        self._lengths = np.zeros(query_count, int)

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row_indices, positions = np.nonzero(
            np.arange(self._matches.shape[1]) < self._lengths[rows, None]
        )
        return rows[row_indices], self._matches[rows[row_indices], positions]

    def offer(
        self, rows: np.ndarray, matches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge new matches into the top ``k``. Return the given rows that now have ``k`` matches, and their k-th ranks."""
        rows, matches = map(
            np.concatenate, zip(self.of(np.unique(rows)), (rows, matches))
        )
        order = arrays.argsort_matches(rows, matches["rank"], matches["id"])
        updated_rows, offsets, counts = np.unique(
            rows[order], return_index=True, return_counts=True
        )
        positions = np.arange(len(order)) - offsets.repeat(counts)
        if (
            extra_slots := min(counts.max(initial=0), self._k) - self._matches.shape[1]
        ) > 0:
            self._matches = np.hstack(
                [
                    self._matches,
                    np.empty((len(self._matches), extra_slots), MATCH_DTYPE),
                ]
            )
        top_k = order[positions < self._k]
        kth = order[positions == self._k - 1]
        self._matches[rows[top_k], positions[positions < self._k]] = matches[top_k]
        self._lengths[updated_rows] = np.minimum(counts, self._k)
        return rows[kth], matches["rank"][kth]

"""Spatial partitioning that shuffles points by cell, so nearby points are processed in the same task."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aislewise.functions.numbers import uniform_hash
from aislewise.functions.sql import integers
from aislewise.operators.joins import shuffle_partition_count
from aislewise.operators.spatial.arrays import to_list_array, as_matrix
from aislewise.operators.spatial.boundaries import SAMPLE_PER_CELL, KDPartitioner
from aislewise.operators.spatial.points import sample_matrix
from aislewise.operators.spatial.regions import SAMPLE_PER_REGION, VoronoiPartitioner

# Work per group is heavily skewed, so allow up to this multiple of the usual shuffle partition count.
HEAVY_TASK_FACTOR = 4
TILES_PER_CORE = 2
# Split an oversized cell into this multiple of the minimum number of subcells, so sampling error leaves none too large.
HEADROOM = 3


@dataclass(frozen=True)
class BlockingConfig:
    """Size limits that bound task memory and trade shuffle volume against parallelism. Exact results are unaffected.

    A table is partitioned into at least ``min_cells`` cells of about ``min_cell_rows`` to ``max_cell_rows`` rows each.
    A single sample determines the boundaries of at most ``max_cells`` cells. If more are needed, executors resample
    and split each oversized cell until none has more than ``max_cell_rows`` distinct points.
    """

    min_cell_rows: int = 512
    max_cell_rows: int = 32_768
    min_cells: int = 12
    max_cells: int = 32_768
    max_visitors: int = 65_536

    def cell_count(self, rows: int) -> float:
        return min(
            rows / self.min_cell_rows,
            max(rows / self.max_cell_rows, self.min_cells),
            self.max_cells,
        )


@dataclass(frozen=True)
class CellPartitioning:
    """A partitioning of a point table into cells, with the shuffles that group rows by cell."""

    boundaries: KDPartitioner | VoronoiPartitioner
    blocking: BlockingConfig

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        blocking: BlockingConfig,
        *,
        rows: int | None = None,
        incomplete: bool = False,
        seed: int = 0,
    ) -> CellPartitioning:
        """Fit k-d tree cells to a materialized point table. Runs a count unless the row count ``rows`` is given."""
        rows = points.count() if rows is None else rows
        sample_size = int(blocking.cell_count(rows) * SAMPLE_PER_CELL)
        sample = (
            sample_matrix(points, sample_size, rows, seed)
            if sample_size > SAMPLE_PER_CELL
            else np.empty((0, 0))
        )
        cells = cls(KDPartitioner.fit(sample, incomplete), blocking)
        previous_count = 0
        while (
            rows > blocking.max_cells * blocking.max_cell_rows
            and cells.count > previous_count
        ):
            cells, previous_count = (
                cells._with_crowded_divided(points, incomplete),
                cells.count,
            )
        return cells

    @classmethod
    def around_centres(
        cls, points: DataFrame, blocking: BlockingConfig, rows: int, seed: int = 0
    ) -> CellPartitioning:
        """Fit Voronoi cells to points with no missing values.

        Falls back to ``fit`` for fewer than two cells, or if the required sample exceeds the table or the sample limit.
        """
        num_cells = blocking.cell_count(rows)
        sample_size = int(num_cells * SAMPLE_PER_REGION)
        if num_cells < 2 or sample_size > min(
            rows, blocking.max_cells * SAMPLE_PER_CELL
        ):
            return cls.fit(points, blocking, rows=rows, seed=seed)
        sample = sample_matrix(points, sample_size, rows, seed)
        return cls(
            VoronoiPartitioner.fit(sample, num_cells, blocking.max_cell_rows / rows),
            blocking,
        )

    @property
    def count(self) -> int:
        return self.boundaries.cell_count

    def place(self, points: DataFrame) -> DataFrame:
        """Add a ``cell`` column with the cell that contains each point."""
        partitioner = self.boundaries

        @F.arrow_udf("int")
        def locate(point: pa.Array) -> pa.Array:
            return pa.array(partitioner.locate(as_matrix(point)))

        return points.withColumn("cell", locate("point"))

    def to_visit(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        home_cells: np.ndarray,
        node_filter: Callable[..., np.ndarray] | None = None,
    ) -> pa.ListArray:
        """Return ``KDPartitioner.visits`` as a list column of the candidate cells for each point."""
        rows, cells = self.boundaries.visits(points, radii, home_cells, node_filter)
        order = rows.argsort()
        return to_list_array(cells[order], rows[order], len(points))

    def group(self, rows: DataFrame) -> GroupedData:
        """Group rows by ``cell``."""
        return group_into_tiles(rows, "cell", self.count)

    def deal(self, rows: DataFrame) -> GroupedData:
        """Group materialized rows into evenly sized tiles of up to about ``max_visitors`` rows.

        Each tile holds rows from a single cell or from consecutive cells.
        """
        counts = self._counts(rows)
        total_rows = max(int(counts.sum()), 1)
        cores = rows.sparkSession.sparkContext.defaultParallelism
        min_tiles = -(-total_rows // self.blocking.max_visitors)
        num_tiles = max(
            min_tiles,
            min(TILES_PER_CORE * cores, total_rows // self.blocking.min_cell_rows),
        )
        offset_sql, count_sql = (
            f"{integers(values, 'bigint')}[cell]"
            for values in (counts.cumsum() - counts, counts)
        )
        tile = F.expr(
            f"int(({offset_sql} + pmod(xxhash64(id), {count_sql})) * {num_tiles} div {total_rows})"
        )
        return group_into_tiles(rows.withColumn("tile", tile), "tile", num_tiles)

    def meet(
        self,
        queries: DataFrame,
        members: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup and apply ``func(queries, members)``, pairing each query once with all members of its ``cell``.

        Cells are salted into *tiles*, each with all of the cell's members and a bounded share of its queries, so a
        skewed cell does not overload a task. ``queries`` is read twice, first to count the queries per cell.
        """
        query_counts = self._counts(queries)
        queries_per_core = (
            query_counts.sum() // queries.sparkSession.sparkContext.defaultParallelism
        )
        tile_counts = -(
            -query_counts
            // min(
                max(queries_per_core, self.blocking.min_cell_rows),
                self.blocking.max_visitors,
            )
        )
        # Give the largest tiles the lowest ids so they are scheduled first.
        order = np.argsort(-query_counts / np.maximum(tile_counts, 1), kind="stable")
        tile_offsets = (np.cumsum(tile_counts[order]) - tile_counts[order])[
            order.argsort()
        ]

        offset_sql = f"{integers(tile_offsets)}[cell]"
        count_sql = f"{integers(tile_counts)}[cell]"
        salted = queries.withColumn(
            "tile", F.expr(f"{offset_sql} + int(pmod(xxhash64(id), {count_sql}))")
        )
        tile_ids = F.expr(
            f"explode(sequence({offset_sql}, {offset_sql} + {count_sql} - 1))"
        )
        replicated = members.filter(f"{count_sql} > 0").withColumn("tile", tile_ids)
        num_tiles = int(tile_counts.sum())
        return (
            group_into_tiles(salted, "tile", num_tiles)
            .cogroup(group_into_tiles(replicated, "tile", num_tiles))
            .applyInArrow(func, schema)
        )

    def _counts(self, rows: DataFrame) -> np.ndarray:
        counts = np.zeros(self.count, dtype=np.int64)
        for cell, count in rows.groupBy("cell").count().collect():
            counts[cell] = count
        return counts

    def _with_crowded_divided(
        self, points: DataFrame, incomplete: bool
    ) -> CellPartitioning:
        """Split oversized cells. Each cell's sample is fitted in one task, and only the splits are collected."""

        def fit_subtree(sample: pa.Table) -> pa.Table:
            subtree = KDPartitioner.fit(
                as_matrix(sample.sort_by("hash")["point"]), incomplete
            )
            return pa.table(
                {"cell": sample["cell"][:1], "inner": [pickle.dumps(vars(subtree))]}
            )

        assigned = self.place(points.selectExpr("point", "xxhash64(point) as hash"))
        sizes = np.zeros(self.count, int)
        for cell, size in (
            assigned.groupBy("cell").agg(F.count_distinct("hash")).collect()
        ):
            sizes[cell] = size
        if sizes.max() <= (limit := self.blocking.max_cell_rows):
            return self
        subcell_counts = np.clip(
            HEADROOM * sizes // limit, None, max(self.blocking.max_cells, HEADROOM)
        ) * (sizes > limit)
        size = f"{integers(sizes, 'bigint')}[cell]"
        sample_size = f"{integers(subcell_counts * SAMPLE_PER_CELL)}[cell]"
        sampled = assigned.filter(
            uniform_hash("hash", self.count) * F.expr(size) < F.expr(sample_size)
        ).distinct()
        fitted = (
            self.group(sampled)
            .applyInArrow(fit_subtree, "cell int, inner binary")
            .collect()
        )
        subtrees = {
            cell: KDPartitioner(**pickle.loads(state)) for cell, state in fitted
        }
        return CellPartitioning(
            self.boundaries.divided(subtrees) if self.count > 1 else subtrees[0],
            self.blocking,
        )


def group_into_tiles(rows: DataFrame, tile_column: str, num_tiles: int) -> GroupedData:
    """Group rows by ``tile_column``, which holds ids below ``num_tiles``, assigning groups to partitions round-robin.

    The groups are small in bytes but CPU-intensive, so the partition count is fixed to prevent AQE from coalescing them.
    """
    num_partitions = min(
        max(num_tiles, 1), HEAVY_TASK_FACTOR * shuffle_partition_count(rows)
    )
    return rows.repartitionById(num_partitions, tile_column).groupBy(tile_column)

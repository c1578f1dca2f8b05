"""Sparse similarity graphs over a point table, and random walks on them.

Each graph exposes ``vertices (id, vertex)``, which maps every point to its vertex, and two methods:

- ``between(assignments)`` returns ``(pivot, other_pivot, weight)`` rows that sum to the total edge weights between the
  groups in ``assignments (id, pivot)``.
- ``walk(vectors, count, roots)`` multiplies ``count`` vectors, given as a point table, by ``P - root * I`` for each
  root, where ``P`` is the transition matrix. It returns ``(id, degree, point, walked)``, where ``point`` holds the
  products and ``walked`` holds those products multiplied once more by ``P``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.sql import integers, number
from aislewise.operators.spatial import arrays
from aislewise.operators.spatial.cells import BlockingConfig, CellPartitioning
from aislewise.operators.spatial.neighbours import with_self_matches
from aislewise.operators.spatial.points import (
    deduplicate_points,
    propagate_to_duplicates,
)
from aislewise.operators.spatial.search import (
    PointBlock,
    NearestNeighbourSearch,
    LeafIndex,
)
from aislewise.sources.storage import ScratchSpace, materialize

MIN_TASK_EDGES = 50_000
MAX_TASK_EDGES = 2_000_000
# Gaussian weights below this threshold are treated as zero.
MIN_EDGE_WEIGHT = 1e-9
# Allows a join on region and id to reuse partitioning by region alone. This only affects performance.
REGION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class NeighbourGraph:
    """A k-nearest-neighbour graph with ``vertices (id, vertex)`` and symmetric ``edges (id, other, weight, degree)``.

    Each vertex's degree is stored only on its zero-weight self-loop. Edges are bucketed by the spatial region of
    ``other``, so random walk steps do not reshuffle them. A vertex's neighbours span only a few regions, and each
    region sends it one partial sum instead of one row per edge.
    """

    vertices: DataFrame
    edges: DataFrame
    buckets: int

    @classmethod
    def of(
        cls, points: DataFrame, neighbour_count: int, scratch: ScratchSpace
    ) -> NeighbourGraph:
        """Build the graph, merging duplicate points that are absent from their own matches into one weighted vertex.

        Such duplicates have identical edges. The number of edges per vertex is then bounded, because a point can be a
        nearest neighbour of only a limited number of distinct points.
        """
        row_count = points.count()
        cores = points.sparkSession.sparkContext.defaultParallelism
        edge_count = 2 * neighbour_count * row_count
        buckets = max(
            math.ceil(edge_count / MAX_TASK_EDGES),
            min(math.ceil(edge_count / MIN_TASK_EDGES), cores),
            2,
        )
        cells = CellPartitioning.fit(points, BlockingConfig(), rows=row_count)
        regions = integers(_assign_regions(points.sparkSession, cells.count, buckets))
        matches = with_self_matches(
            points, cells, NearestNeighbourSearch(neighbour_count + 1, rounded=False)
        )
        endpoints = matches.selectExpr(
            "id",
            "transform(matches, one -> struct(one.id as id, one.cell as cell)) as near",
        )
        vertex_sql = "element_at(near, int(coalesce(nullif(array_position(near.id, id), 0), -1)))"
        adjacency = materialize(endpoints.selectExpr("*", f"{vertex_sql} as own"))
        edges = (
            adjacency.groupBy("own", "near")
            .count()
            .selectExpr("own", "explode(near) as other", "count")
            .selectExpr("stack(2, own, other, other, own) as (a, b)", "count")
            .withColumns(
                {
                    "region": F.expr(f"{regions}[a.cell]"),
                    "origin": F.expr(f"{regions}[b.cell]"),
                }
            )
            .selectExpr("a.id", "region", "b.id as other", "origin", "count")
            .repartition(buckets, "origin")
            .groupBy("id", "region", "other", "origin")
            .agg(F.expr("if(id = other, 0, sum(count) / 2) as weight"))
            .selectExpr(
                "*",
                "if(id = other, sum(weight) over (partition by other, origin), 0) as degree",
            )
        )
        vertices = adjacency.selectExpr(
            "id", "own.id as vertex", f"{regions}[own.cell] as region"
        )
        return cls(
            vertices.coalesce(buckets),
            scratch.bucketed(edges, ["origin"], buckets),
            buckets,
        )

    def between(self, assignments: DataFrame) -> DataFrame:
        return self.edges.join(assignments, "id").join(
            assignments.toDF("other", "other_pivot"), "other"
        )

    def walk(self, vectors: DataFrame, count: int, roots: Sequence[float]) -> DataFrame:
        """Run all steps as one query. Each step is a join, a partial sum per region and a final sum across regions."""

        def expand(template: str) -> str:
            return ", ".join(template.format(i) for i in range(count))

        def build_step_sql(state: str, root: float, aggregates: str) -> str:
            # Wrapping the root in an array stops codegen from inlining it, so all steps reuse the same generated code.
            messages = f"""select /*+ shuffle_hash(state) */
                              edges.id as receiver, edges.region, origin, other, weight, {expand("x{0}")},
                              weight - array(0D, {number(root)})[int(edges.id = other)] * degree as share
                       from {{edges}} as edges join ({state}) as state on state.id = other and state.region = origin"""
            partial_sums = f"""select /*+ repartition({self.buckets}, region) */
                                  receiver, region, sum(weight) as weight, {expand("sum(share * x{0}) as sent{0}")},
                                  {expand("sum(if(receiver = other, x{0}, 0)) as own{0}")}
                           from ({messages}) group by origin, region, receiver"""
            return f"select receiver as id, region, {aggregates} from ({partial_sums}) group by region, receiver"

        with_region = materialize(
            vectors.join(self.vertices.select("id", "region"), "id")
        )
        updated = "sum(sent{0}) / sum(weight)"
        current = expand("sum(own{0})")
        components = expand("point[{0}] as x{0}")
        state = f"select /*+ repartition({self.buckets}, region) */ id, region, {components} from {{vectors}}"
        for root in roots:
            state = build_step_sql(state, root, expand(updated + " as x{0}"))
        query = build_step_sql(
            state,
            0,
            f"sum(weight) as degree, array({current}) as point, array({expand(updated)}) as walked",
        )
        return vectors.sparkSession.sql(
            query, edges=self.edges, vectors=with_region
        ).drop("region")


@dataclass(frozen=True)
class RadiusGraph:
    """A graph with Gaussian weights ``exp(-gamma * d^2)``, truncated at the radius where they reach ``MIN_EDGE_WEIGHT``.

    The number of points within that radius is unbounded, so edges are never materialized. Instead, ``visitors``
    replicates each point to the cells within its radius, and each step computes its weights to those cells'
    ``members``. A self-loop of the minimum weight keeps the random walk defined for isolated points.
    """

    vertices: DataFrame
    members: DataFrame
    visitors: DataFrame
    cells: CellPartitioning
    gamma: float
    scratch: ScratchSpace

    @classmethod
    def of(
        cls,
        points: DataFrame,
        gamma: float,
        scratch: ScratchSpace,
        blocking: BlockingConfig = BlockingConfig(),
    ) -> RadiusGraph:
        points, cells = points.select("id", "point"), CellPartitioning.fit(
            points, blocking
        )
        members = scratch.snapshot(cells.place(deduplicate_points(points)))
        radius = _cutoff_radius(gamma)

        def replicate_to_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
            radii = np.full(len(batch), radius)
            no_home_cell = np.full(len(batch), -1)
            rows, cell_ids = cells.boundaries.visits(
                arrays.as_matrix(batch["point"]), radii, no_home_cell
            )
            return (
                batch.select(["id", "point", "size"])
                .take(rows)
                .append_column("cell", cell_ids)
            )

        schema = "id bigint, point array<double>, size bigint, cell int"
        replicas = scratch.snapshot(
            members.mapInArrow(lambda batches: map(replicate_to_cells, batches), schema)
        )
        vertices = propagate_to_duplicates(
            points, members.selectExpr("id", "point", "size", "id as vertex")
        )
        return cls(vertices, members, replicas, cells, gamma, scratch)

    def between(self, assignments: DataFrame) -> DataFrame:
        gamma = self.gamma

        def sum_pivot_weights(left: pa.Table, right: pa.Table) -> pa.Table:
            (left_pivots, left_idx), (right_pivots, right_idx) = (
                np.unique(side["pivot"], return_inverse=True) for side in (left, right)
            )
            sums = np.zeros((len(left_pivots), len(right_pivots)))
            sizes = left["size"].to_numpy()
            for rows, columns, weights in _iter_weight_chunks(
                PointBlock.of(left), PointBlock.of(right), gamma
            ):
                matched = np.unique(right_idx[columns])
                np.add.at(
                    sums,
                    (left_idx[rows, None], matched),
                    sizes[rows, None] * weights @ (right_idx[columns, None] == matched),
                )
            row, column = np.nonzero(sums)
            return pa.table(
                {
                    "pivot": left_pivots[row],
                    "other_pivot": right_pivots[column],
                    "weight": sums[row, column],
                }
            )

        sides = (
            self.scratch.snapshot(side.join(assignments, "id"))
            for side in (self.visitors, self.members)
        )
        return self.cells.meet(
            *sides, sum_pivot_weights, "pivot int, other_pivot int, weight double"
        )

    def walk(self, vectors: DataFrame, count: int, roots: Sequence[float]) -> DataFrame:
        for root in roots:
            shifted = f"zip_with(walked, point, (after, before) -> after - {number(root)} * before) as point"
            vectors = self.scratch.snapshot(
                self._step(vectors, count).selectExpr("id", shifted)
            )
        return self._step(vectors, count)

    def _step(self, vectors: DataFrame, count: int) -> DataFrame:
        gamma = self.gamma

        def aggregate_messages(left: pa.Table, right: pa.Table) -> pa.Table:
            values = np.column_stack(
                [arrays.as_matrix(right["vector"]), np.ones(len(right))]
            )
            sums = np.zeros((len(left), count + 1))
            for rows, columns, weights in _iter_weight_chunks(
                PointBlock.of(left), PointBlock.of(right), gamma
            ):
                sums[rows] += weights @ values[columns]
            return left.select(["id", "size"]).append_column(
                "sums", arrays.matrix_to_column(sums)
            )

        senders = self.members.join(vectors.selectExpr("id", "point as vector"), "id")
        partial_sums = self.cells.meet(
            self.visitors,
            senders,
            aggregate_messages,
            "id bigint, size bigint, sums array<double>",
        )
        means_sql = ", ".join(
            f"sum(sums[{i}]) / sum(sums[{count}])" for i in range(count)
        )
        aggregates = F.expr(f"sum(size * sums[{count}]) as degree"), F.expr(
            f"array({means_sql}) as walked"
        )
        return partial_sums.groupBy("id").agg(*aggregates).join(vectors, "id")


def _assign_regions(spark: SparkSession, cells: int, buckets: int) -> list[int]:
    """Return each cell's region id. Consecutive cells are nearby and share a region; each region has its own bucket."""
    candidates = spark.range(16 * buckets, numPartitions=1).selectExpr(
        "int(id) as region"
    )
    region_per_bucket = candidates.groupBy(
        F.pmod(F.hash("region"), F.lit(buckets))
    ).agg(F.min("region"))
    region_ids = sorted(region_id for _, region_id in region_per_bucket.collect())
    return [region_ids[cell * len(region_ids) // cells] for cell in range(cells)]


def _cutoff_radius(gamma: float) -> float:
    return math.sqrt(-math.log(MIN_EDGE_WEIGHT) / gamma)


def _iter_weight_chunks(
    left: PointBlock, right: PointBlock, gamma: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, columns, weights)`` chunks of the weight matrix from points to groups of duplicates.

    A point's weight to itself is reduced to ``MIN_EDGE_WEIGHT``.
    """
    if not len(left) or not len(right):
        return
    leaf_index = LeafIndex(right.points, len(left))
    radius = _cutoff_radius(gamma)
    candidates = leaf_index.boundaries.visits(
        left.points, np.full(len(left), radius), home=np.full(len(left), -1)
    )
    for rows, columns in leaf_index.meetings(*candidates):
        for chunk, distances in arrays.iter_distance_chunks(
            left.points[rows], right.points[columns]
        ):
            is_self = left.ids[rows[chunk], None] == right.ids[columns]
            multiplicity = np.where(
                is_self,
                right.sizes[columns] - 1 + MIN_EDGE_WEIGHT,
                right.sizes[columns],
            )
            yield rows[chunk], columns, np.where(
                distances <= radius,
                multiplicity * np.exp(-gamma * np.square(distances)),
                0,
            )

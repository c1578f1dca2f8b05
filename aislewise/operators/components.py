"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import lookup_join
from aislewise.operators.spatial.arrays import union_sets
from aislewise.sources.storage import materialize, snapshot

MAX_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``. A component's ID is one of its nodes.

    The graph is contracted until at most ``max_task_edges`` edges remain, then solved in a single task. Each
    contraction maps every node to the minimum of itself and its neighbours under a new random ordering, which removes
    a constant fraction of the nodes regardless of the graph's topology (Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while edges.count() > max_task_edges:
        leaders = snapshot(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = snapshot(
            _normalize_edges(
                map_to_components(map_to_components(edges, "a", leaders), "b", leaders)
            )
        )
    components = materialize(
        edges.repartition(1).mapInArrow(
            _compute_local_components, "node bigint, component bigint"
        )
    )
    for leaders in reversed(contractions):
        components = snapshot(map_to_components(leaders, "component", components))
    return components


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs. Unmatched nodes keep their own ID."""
    lookup = components.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    joined = lookup_join(df, lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_component", column)).select(
        *df.columns
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    return (
        edges.withColumn(
            "lower", F.expr(f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)")
        )
        .withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.expr(f"min_by(lower, xxhash64(lower, {seed})) as component"))
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [
            np.empty((2, 0), dtype=np.int64),
            *[np.stack([batch["a"], batch["b"]]) for batch in batches],
        ]
    )
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *endpoint_indices)
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})

"""Linear-time estimation of each cluster's mean silhouette, with a guaranteed error bound.

Each cluster is summarised by micro-clusters around its own pivots. Their moments give the exact sums of the squared and
fourth-power distances from any point, which yield lower and upper bounds on the sum of distances by Holder's
inequality. Pivots are added until the bounds are tight enough. The number required depends on cluster shape, not on
cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numbers import uniform_hash
from aislewise.functions.sql import integers, quoted
from aislewise.operators.clustering.silhouette import score
from aislewise.operators.joins import shuffle_partition_count
from aislewise.operators.ranking import top_per_group
from aislewise.operators.segments import count_by_label
from aislewise.operators.spatial import arrays
from aislewise.operators.spatial.points import deduplicate_points, sum_over_batches
from aislewise.sources.storage import materialize
from aislewise.sources.tables import collect_at_most, create_small_df

INITIAL_PIVOTS = 128
PIVOT_GROWTH_FACTOR = 4
MAX_MICRO_CLUSTERS = 250_000


def estimate_mean_silhouettes(
    points: DataFrame, label_col: str, max_error: float = 0.02
) -> DataFrame:
    """Return ``(label_col, customers, silhouette)`` within ``max_error`` of the exact mean; no rows for one label."""
    spark = points.sparkSession
    sizes = count_by_label(points, label_col)
    schema = f"{quoted(label_col)} int, customers bigint, silhouette double"
    if len(sizes) < 2:
        return create_small_df(spark, [], schema)
    indexed = points.selectExpr(
        "id",
        "point",
        f"array_position({integers(sizes)}, {quoted(label_col)}) - 1 as cluster",
    )
    distinct = materialize(
        deduplicate_points(indexed.filter("cluster >= 0")).repartition(
            shuffle_partition_count(points), "id"
        )
    )
    counts = np.array(list(sizes.values()))
    pivots_per_cluster = INITIAL_PIVOTS
    distinct_counts = list(count_by_label(distinct, "cluster").values())
    while True:
        pivots = _sample_pivots(distinct, pivots_per_cluster, distinct_counts)
        lower, estimate, upper = (
            _sum_silhouette_bounds(
                distinct, pivots, _compute_moments(distinct, pivots), counts
            ).T
            / counts
        )
        if (upper - lower).max() <= 2 * max_error or pivots_per_cluster >= max(
            distinct_counts
        ):
            clipped = np.clip(estimate, upper - max_error, lower + max_error)
            return create_small_df(
                spark, zip(sizes, sizes.values(), clipped.tolist()), schema
            )
        pivots_per_cluster *= PIVOT_GROWTH_FACTOR


def _sample_pivots(
    points: DataFrame, sample_size: int, distinct_counts: Sequence[int]
) -> list[np.ndarray]:
    """Sample up to ``sample_size`` points per cluster. A prefilter avoids sending a whole large cluster to one task."""
    sample_key = uniform_hash("id", sample_size)
    candidates = points.filter(
        sample_key * F.expr(f"{integers(distinct_counts, 'bigint')}[cluster]")
        <= 2 * sample_size
    )
    sampled = top_per_group(
        candidates, ["cluster"], [sample_key, "id"], sample_size
    ).select("cluster", "point")
    pivots = [[] for _ in distinct_counts]
    for cluster, point in sorted(
        collect_at_most(
            sampled, MAX_MICRO_CLUSTERS, "micro-clusters; allow a larger error"
        )
    ):
        pivots[cluster].append(point)
    return [np.array(cluster_pivots) for cluster_pivots in pivots]


def _compute_moments(points: DataFrame, pivots: list[np.ndarray]) -> list[np.ndarray]:
    """Sum ``column_products`` of ``(1, y, |y|^2)`` per cluster and pivot, with y relative to the first pivot."""
    offsets = np.cumsum([0, *map(len, pivots)])

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = arrays.as_matrix(batch["point"])
            sizes = batch["size"].to_numpy()
            for cluster, rows in arrays.group_by_key(
                np.arange(len(batch)), batch["cluster"].to_numpy()
            ).items():
                shifted = matrix[rows] - pivots[cluster][0]
                augmented = np.column_stack(
                    [np.ones(len(rows)), shifted, arrays.squared_norms(shifted)]
                )
                products = arrays.column_products(augmented)
                used, nearest = np.unique(
                    arrays.nearest_centre(matrix[rows], pivots[cluster]),
                    return_inverse=True,
                )
                sums = arrays.sum_by_label(
                    nearest, products * sizes[rows, None], len(used)
                )
                yield pa.record_batch(
                    {
                        "pivot": offsets[cluster] + used,
                        "sums": arrays.matrix_to_column(sums),
                    }
                )

    sums_sql = ", ".join(
        f"sum(sums[{i}])" for i in range(math.comb(pivots[0].shape[1] + 3, 2))
    )
    by_pivot = points.mapInArrow(
        aggregate_batches, "pivot bigint, sums array<double>"
    ).groupBy("pivot")
    totals = (
        by_pivot.agg(F.expr(f"array({sums_sql}) as sums")).toArrow().sort_by("pivot")
    )
    return np.split(arrays.as_matrix(totals["sums"]), offsets[1:-1])


def _sum_silhouette_bounds(
    points: DataFrame,
    pivots: list[np.ndarray],
    moments: list[np.ndarray],
    counts: np.ndarray,
) -> np.ndarray:
    """Sum the lower bounds, estimates and upper bounds of the points' silhouettes per cluster."""
    origins = [cluster_pivots[0] for cluster_pivots in pivots]

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = arrays.as_matrix(batch["point"])
        labels = batch["cluster"].to_numpy()
        bounds = [
            np.hstack(list(_distance_bounds(matrix - origin, sums)))
            for origin, sums in zip(origins, moments)
        ]
        lower, upper = np.stack(bounds, axis=2)
        # A Taylor expansion of the square root puts the exact value about a quarter of the gap below the upper bound.
        estimate = score(0.75 * upper + 0.25 * lower, counts, labels)
        scores = np.column_stack(
            [
                score(lower, counts, labels, upper),
                estimate,
                score(upper, counts, labels, lower),
            ]
        )
        return arrays.sum_by_label(
            labels, scores * batch["size"].to_numpy()[:, None], len(counts)
        )

    return sum_over_batches(points, aggregate_batch, (len(counts), 3))


def _distance_bounds(shifted: np.ndarray, moments: np.ndarray) -> Iterator[np.ndarray]:
    """Yield chunks of lower and upper bounds on each point's sum of distances to one cluster."""
    factors = np.column_stack(
        [arrays.squared_norms(shifted), -2 * shifted, np.ones(len(shifted))]
    )
    term_count = factors.shape[1]
    weighted_moments = moments * (2 - np.eye(term_count)[np.triu_indices(term_count)])
    for rows in arrays.iter_chunk_slices(len(shifted), len(moments)):
        square_sums = np.maximum(factors[rows] @ moments[:, :term_count].T, 0)
        products = arrays.column_products(factors[rows])
        fourth_power_sums = np.maximum(
            products @ weighted_moments.T,
            np.square(square_sums) / moments[:, 0] + 1e-300,
        )
        lower = square_sums * np.sqrt(square_sums / fourth_power_sums)
        upper = np.sqrt(square_sums * moments[:, 0])
        yield np.stack([lower.sum(axis=1), upper.sum(axis=1)])

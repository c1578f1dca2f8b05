"""Cluster centre computation, nearest-centre assignment and micro-cluster summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.numbers import uniform_hash
from aislewise.operators.segments import MAX_SEGMENTS
from aislewise.operators.spatial import arrays
from aislewise.operators.spatial.points import (
    as_point,
    require_complete,
    sum_over_batches,
)
from aislewise.schema import require_columns
from aislewise.sources.tables import collect_at_most, create_small_df

MIN_MICRO_CLUSTERS = 96
MAX_MICRO_CLUSTERS = 1024
ROWS_PER_MICRO_CLUSTER = 8


@dataclass(frozen=True)
class Centres:
    """Labelled cluster centres. Points are assigned to the nearest centre, with ties going to the first."""

    labels: np.ndarray
    points: np.ndarray

    @classmethod
    def numbered(cls, points: np.ndarray) -> Centres:
        return cls(np.arange(len(points), dtype=np.int32), points)

    @classmethod
    def of_groups(cls, points: DataFrame, label_col: str) -> Centres:
        """Compute the centroid of each label in ascending label order, ignoring rows with a null label."""
        means = (
            points.filter(F.col(label_col).isNotNull())
            .select(
                F.col(label_col).alias("label"),
                F.posexplode("point").alias("dimension", "x"),
            )
            .groupBy("label", "dimension")
            .agg(F.avg("x").alias("x"))
            .groupBy("label")
            .agg(F.expr("sort_array(collect_list(struct(dimension, x))).x as centre"))
        )
        return cls.from_table(means)

    @classmethod
    def from_table(cls, table: DataFrame) -> Centres:
        rows = sorted(
            collect_at_most(
                table.select("label", "centre"), MAX_SEGMENTS, "cluster centres"
            )
        )
        if not rows:
            raise ValueError("No customer has a label, so there are no centres")
        labels, points = zip(*rows)
        return cls(np.array(labels, dtype=np.int32), np.array(points, dtype=float))

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(self.labels.tolist(), self.points.tolist())
        return create_small_df(spark, rows, "label int, centre array<double>").coalesce(
            1
        )

    def assign(self, points: DataFrame, label_col: str = "cluster") -> DataFrame:
        """Add the label of each point's nearest centre, and the ``distance`` to it."""
        labels, centres = self.labels, self.points

        @F.arrow_udf("label int, distance double")
        def find_nearest(point: pa.Array) -> pa.Array:
            matrix = arrays.as_matrix(point)
            nearest = arrays.nearest_centre(matrix, centres)
            distance = arrays.distances(matrix, centres[nearest])
            return pa.StructArray.from_arrays(
                [labels[nearest], distance], ["label", "distance"]
            )

        output_cols = {
            label_col: F.col("_nearest.label"),
            "distance": F.col("_nearest.distance"),
        }
        return (
            points.withColumn("_nearest", find_nearest("point"))
            .withColumns(output_cols)
            .drop("_nearest")
        )

    def renumbered(self, points: DataFrame) -> Centres:
        """Relabel the centres from 0 by minimum member id, so that identical clusterings get identical labels.

        Empty clusters come last.
        """
        min_ids = dict(
            self.assign(points).groupBy("cluster").agg(F.min("id")).collect()
        )
        sorted_labels = sorted(
            set(self.labels.tolist()), key=lambda label: min_ids.get(label, math.inf)
        )
        label_map = {label: i for i, label in enumerate(sorted_labels)}
        return Centres(
            np.array(
                [label_map[label] for label in self.labels.tolist()], dtype=np.int32
            ),
            self.points,
        )


@dataclass(frozen=True)
class MicroClusters:
    """A summary of the full dataset: the count and mean of the points nearest to each pivot.

    ``inertia`` is the approximation error: the sum of squared distances from the points to those means.
    """

    pivots: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float

    @classmethod
    def of(
        cls,
        points: DataFrame,
        seed: int,
        at_least: int = 1,
        at_most: int = MAX_MICRO_CLUSTERS,
    ) -> MicroClusters:
        pivots = choose_pivots(points, seed, at_least, at_most)
        if not len(pivots):
            return cls(pivots, np.empty(0), pivots, 0.0)

        def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
            matrix = arrays.as_matrix(batch["point"])
            nearest = arrays.nearest_centre(matrix, pivots)
            stats = np.column_stack(
                [
                    np.ones(len(matrix)),
                    arrays.squared_norms(matrix - pivots[nearest]),
                    matrix,
                ]
            )
            return arrays.sum_by_label(nearest, stats, len(pivots))

        totals = sum_over_batches(
            points.select("point"), aggregate_batch, (len(pivots), pivots.shape[1] + 2)
        )
        sizes = totals[:, 0]
        means = totals[:, 2:] / totals[:, :1]
        return cls(
            pivots,
            sizes,
            means,
            max(totals[:, 1].sum() - sizes @ arrays.squared_norms(means - pivots), 0.0),
        )


def nearest_centre_per_model(models: Sequence[np.ndarray]) -> Column:
    """Return an array column with the index of the centre nearest to ``point`` in each model."""

    @F.arrow_udf("array<int>")
    def find_nearest(point: pa.Array) -> pa.Array:
        matrix = arrays.as_matrix(point)
        return arrays.matrix_to_column(
            np.column_stack(
                [arrays.nearest_centre(matrix, centres) for centres in models]
            )
        )

    return find_nearest("point")


def choose_pivots(
    points: DataFrame, seed: int, at_least: int = 1, at_most: int = MAX_MICRO_CLUSTERS
) -> np.ndarray:
    """Sample distinct pivots that cover a materialized point table.

    Half are sampled uniformly and the rest in proportion to their squared distance from those, so that small outlying
    groups also get pivots (Bahmani et al., 2012). Sampling depends on ids, not on partitioning. Fewer than ``at_least``
    pivots are returned only if the table has too few distinct points.
    """
    row_count = points.count()
    if not row_count:
        return np.empty((0, 0))
    sample_size = max(
        min(max(row_count // ROWS_PER_MICRO_CLUSTER, MIN_MICRO_CLUSTERS), at_most) // 2,
        at_least,
    )

    def sample_points(weighted: DataFrame, seed_offset: int) -> np.ndarray:
        ranked = weighted.orderBy(
            -F.log(uniform_hash("id", seed + seed_offset)) / F.col("weight"), "id"
        )
        return arrays.as_matrix(
            ranked.limit(sample_size).select("point").toArrow()["point"]
        )

    pivots = np.unique(sample_points(points.withColumn("weight", F.lit(1)), 0), axis=0)
    while True:
        weighted = (
            Centres.numbered(pivots)
            .assign(points)
            .withColumn("weight", F.expr("pow(distance, 2) + 1e-300"))
        )
        expanded_pivots = np.unique(
            np.vstack([pivots, sample_points(weighted, len(pivots))]), axis=0
        )
        if len(expanded_pivots) >= at_least or len(expanded_pivots) == len(pivots):
            return expanded_pivots
        pivots = expanded_pivots


def assign_to_nearest(
    df: DataFrame,
    labelled: DataFrame,
    features: Sequence[str],
    label_col: str = "cluster",
) -> DataFrame:
    """Add the label of each row's nearest centroid, computed from ``labelled``, and the ``distance`` to it."""
    require_columns(labelled, [label_col])
    require_complete(df, features)
    centres = Centres.of_groups(
        labelled.withColumn("point", as_point(features)), label_col
    )
    return centres.assign(df.withColumn("point", as_point(features)), label_col).drop(
        "point"
    )

"""Helpers for point tables, the input to all searches and clustering: a unique ``id`` and a ``point`` array of doubles."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numbers import uniform_hash
from aislewise.functions.sql import double_array_expr, quoted
from aislewise.operators.joins import lookup_join
from aislewise.operators.spatial.arrays import as_matrix, matrix_to_column
from aislewise.schema import (
    CUSTOMER_ID,
    numeric_columns,
    require_columns,
    exclude_columns,
)
from aislewise.sources.storage import materialize

MAX_COLLECTED_SUMS = 64


def as_point(features: Sequence[str]) -> Column:
    """Combine the feature columns into a single array of doubles."""
    return F.expr(double_array_expr(features))


def to_points(
    df: DataFrame,
    features: Sequence[str],
    key: str = CUSTOMER_ID,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a point table from the given features, passing through the columns in ``keep``."""
    require_columns(df, features)
    return df.select(
        F.expr(f"bigint({quoted(key)}) as id"),
        as_point(features).alias("point"),
        *map(quoted, keep),
    )


def feature_points(
    df: DataFrame,
    exclude: Sequence[str] = (),
    key: str = CUSTOMER_ID,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a materialized point table from all numeric columns except ``key`` and those in ``exclude``.

    The feature columns must have no missing values.
    """
    features = numeric_columns(df, [key, *exclude])
    materialized = materialize(df.selectExpr(*map(quoted, [key, *features, *keep])))
    require_complete(materialized, features)
    return to_points(materialized, features, key, keep)


def restore_key_column(df: DataFrame, key: str = CUSTOMER_ID) -> DataFrame:
    """Rename ``id`` back to ``key`` so that a result can be joined to its source table."""
    return df.withColumnRenamed("id", key)


def require_complete(df: DataFrame, features: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any features with null or non-finite values, which make distances undefined."""
    missing_counts = df.selectExpr(
        *[
            f"count_if((abs({quoted(name)}) < double('inf')) is not true)"
            for name in features
        ]
    ).first()
    incomplete_features = [
        name for name, count in zip(features, missing_counts) if count
    ]
    if incomplete_features:
        raise ValueError(
            f"Features have missing values: {', '.join(incomplete_features)}"
        )


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in ``id``, keeping the lowest id and adding the group's row count as ``size``."""
    return points.groupBy(*exclude_columns(points.columns, "id")).agg(
        F.min("id").alias("id"), F.count("*").alias("size")
    )


def propagate_to_duplicates(points: DataFrame, results: DataFrame) -> DataFrame:
    """Propagate results computed on ``deduplicate_points`` output to all original rows. Only duplicates need a join."""
    duplicates = lookup_join(
        points,
        results.filter("size > 1").drop("id"),
        exclude_columns(points.columns, "id"),
    )
    return results.filter("size = 1").unionByName(duplicates).drop("point", "size")


def sample_matrix(
    points: DataFrame, sample_size: int, total_rows: int, seed: int
) -> np.ndarray:
    """Sample about ``sample_size`` of the ``total_rows`` points and return the distinct ones as a matrix.

    Rows are selected by a hash of their id, so the sample does not depend on partitioning.
    """
    sampled = points.filter(uniform_hash("id", seed) < sample_size / max(total_rows, 1))
    sample_table = sampled.select(F.xxhash64("point").alias("hash"), "point").toArrow()
    return as_matrix(sample_table["point"])[
        np.unique(sample_table["hash"], return_index=True)[1]
    ]


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the model-sized arrays that ``batch_func`` returns for each batch of a materialized table.

    Each task computes a partial sum. With many partitions, a shuffle combines the partial sums before they are collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_func, batches), np.zeros(shape))
        yield pa.record_batch({"total": matrix_to_column(total.reshape(1, -1))})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "total": matrix_to_column(
                        as_matrix(batch["total"]).sum(axis=0, keepdims=True)
                    )
                }
            )

    partial_sums = df.mapInArrow(sum_partition, "total array<double>")
    if df.rdd.getNumPartitions() > MAX_COLLECTED_SUMS:
        partial_sums = partial_sums.repartition(MAX_COLLECTED_SUMS).mapInArrow(
            merge_partial_sums, partial_sums.schema
        )
    return as_matrix(partial_sums.toArrow()["total"]).reshape(-1, *shape).sum(axis=0)

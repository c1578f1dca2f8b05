"""Exact silhouette scores match whether tasks read comparison points from storage or receive them through Spark."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from aislewise.operators.spatial.arrays import matrix_to_column
from aislewise.sources.tables import create_small_df
from aislewise.sources.task_tables import TaskTable
from tests.support import make_edge_case_points

LABELLED_SCHEMA = "id bigint, point array<double>, coarse int, fine int"
SCORE_COLUMNS = {"coarse": "coarse_score", "fine": "fine_score"}


def make_labelled_points(num_points: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return points with coarse and fine cluster labels.

    The fine labels include a singleton cluster and split duplicate points across clusters.
    """
    points = make_edge_case_points(num_points, 3).clip(max=2)
    coarse = (points[:, 0] > 0.5).astype(int)
    return (
        points,
        coarse,
        np.where(
            np.arange(num_points) == 9, 40, 3 * coarse + np.arange(num_points) % 2
        ),
    )


def make_labelled_df(spark, *columns: np.ndarray):
    return create_small_df(
        spark,
        zip(range(len(columns[0])), *(column.tolist() for column in columns)),
        LABELLED_SCHEMA,
    )


def test_task_table_reads_all_files_from_path_with_special_characters(spark, tmp_path):
    parquet_dir = str(tmp_path / "stored points é")
    spark.range(100, numPartitions=3).write.parquet(parquet_dir)
    batches = list(TaskTable.of(spark.read.parquet(parquet_dir)).batches(["id"], 7))
    assert max(map(len, batches)) == 7
    assert pa.Table.from_batches(batches)["id"].to_pylist() == list(range(100))

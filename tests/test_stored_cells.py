"""Exact search results match whether tasks read cells from storage or queries are shuffled to the cells."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from aislewise.operators.spatial.cells import BlockingConfig, CellPartitioning
from aislewise.operators.spatial.neighbours import neighbour_pairs
from aislewise.sources import task_tables
from tests import brute_force
from tests.support import make_edge_case_points, to_indexed_pandas, make_point_table

SMALL_CELLS = BlockingConfig(min_cell_rows=50, max_cell_rows=50, max_visitors=150)


@pytest.fixture(params=["stored", "sent"])
def route(request, monkeypatch):
    """Force one search path by disabling query replication ("stored") or task access to shared storage ("sent")."""
    if request.param == "stored":
        monkeypatch.delattr(CellPartitioning, "meet")
    else:
        monkeypatch.setattr(task_tables, "_can_read", lambda *_: False)
        monkeypatch.delattr(task_tables.TaskTable, "at")


def test_neighbours_match_brute_force_with_ties_and_duplicates(spark, route):
    points = np.random.default_rng(1).integers(9, size=(400, 2)) / 10
    result_pdf = to_indexed_pandas(
        neighbour_pairs(make_point_table(spark, points), 5, blocking=SMALL_CELLS),
        ["id", "position"],
    )
    assert_array_equal(
        result_pdf["neighbour_id"].unstack(), brute_force.nearest_neighbours(points, 5)
    )


def test_hot_cell_queries_are_split_into_balanced_groups(spark):
    partitioning = CellPartitioning.fit(
        make_point_table(spark, make_edge_case_points(300, 2)), SMALL_CELLS
    )
    queries = spark.range(6000).selectExpr("id", "int(id % 20 = 0) as cell")
    group_sizes = (
        partitioning.deal(queries)
        .applyInArrow(lambda group: pa.table({"rows": [len(group)]}), "rows bigint")
        .toPandas()
    )
    assert (
        group_sizes["rows"].sum() == 6000
        and group_sizes["rows"].max() < 1.5 * SMALL_CELLS.max_visitors
    )

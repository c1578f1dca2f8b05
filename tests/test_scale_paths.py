"""Tests for behavior that matters only at scale: jobs whose lookups cannot be broadcast, and query plan structure."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_allclose

from aislewise.operators import baskets
from aislewise.operators.clustering import similarity_graphs
from aislewise.operators.spatial.neighbours import limit_duplicate_points
from aislewise.plans import cleaning, exploration, files, mining
from aislewise.sources.storage import (
    ScratchSpace,
    SharedPath,
    materialize,
    get_checkpoint_dir,
)
from tests import brute_force
from tests.support import to_indexed_pandas, make_point_table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_duplicate_customers_are_dropped_before_shuffle(spark, small_dir, capsys):
    plan = get_query_plan(cleaning.dedup_customers(spark, small_dir), capsys)
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_scan_uses_column_pruning_and_filter_pushdown(spark, small_dir, capsys):
    plan = get_query_plan(exploration.geo_density(spark, small_dir), capsys)
    assert (
        "ReadSchema: struct<row_no:bigint,customer_id:bigint,latitude:double,longitude:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan


def test_item_list_is_parsed_once_without_python_udf(spark, small_dir, capsys):
    plan = get_query_plan(mining.items_summary(spark, small_dir), capsys)
    assert plan.count("from_json") == 1 and "Python" not in plan


def test_scratch_tables_are_cleaned_up_on_context_exit(spark):
    with pytest.raises(RuntimeError, match="stopped on purpose"), ScratchSpace(
        spark
    ) as scratch:
        scratch_dfs = [
            scratch.snapshot(spark.range(3)),
            scratch.bucketed(spark.range(3), ["id"], 2),
        ]
        materialized_df = materialize(scratch_dfs[0].union(scratch_dfs[1]))
        paths = [
            SharedPath(spark, path) for df in scratch_dfs for path in df.inputFiles()
        ]
        assert paths and all(path.exists() for path in paths)
        raise RuntimeError("stopped on purpose")
    assert (
        materialized_df.count() == 6
        and not any(path.exists() for path in paths)
        and not spark.catalog.listTables()
    )


def test_checkpoint_dir_comes_from_session_config(spark):
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_random_walk_step_preaggregates_edges_by_vertex_and_region(spark, monkeypatch):
    monkeypatch.setattr(similarity_graphs, "MIN_TASK_EDGES", 5000)
    points = np.random.default_rng(0).random((3000, 2))
    weights = np.zeros((3000, 3000))
    points_df = make_point_table(spark, points)
    np.put_along_axis(
        weights, np.asarray(brute_force.nearest_neighbours(points, 9)), 0.5, axis=1
    )
    weights += weights.T.copy()
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    with ScratchSpace(spark) as scratch:
        graph = similarity_graphs.NeighbourGraph.of(points_df, 9, scratch)
        assert graph.edges.select("origin").distinct().count() > 1
        assert (
            graph.edges.select("id", "origin").distinct().count()
            < graph.edges.count() / 8
        )
        result_pdf = to_indexed_pandas(graph.walk(points_df, 2, [0.25]), "id")
    assert_allclose(
        np.stack(result_pdf["point"]),
        transition_matrix @ points - 0.25 * points,
        atol=1e-12,
    )
    assert_allclose(
        np.stack(result_pdf["walked"]),
        transition_matrix @ np.stack(result_pdf["point"]),
        atol=1e-12,
    )


def test_limit_duplicate_points_shuffles_only_when_limit_is_exceeded(spark, capsys):
    points_df = materialize(make_point_table(spark, [7, 1, 7, 2, 7, 2]))
    assert "Exchange" not in get_query_plan(
        limit_duplicate_points(points_df, 3), capsys
    )
    assert to_indexed_pandas(
        limit_duplicate_points(points_df, 2), "id"
    ).index.tolist() == [0, 1, 2, 3, 5]


def test_baskets_are_shuffled_before_parsing(spark, capsys):
    invoices = spark.range(9000).selectExpr(
        "id as invoice_id", "concat('[', id) as list_of_goods", "id as customer_id"
    )
    exchanges = re.findall(
        r"\) Exchange\nInput.*",
        get_query_plan(baskets.basket_stats(materialize(invoices)), capsys),
    )
    assert any("list_of_goods#" in exchange for exchange in exchanges)
    assert not any(" goods#" in exchange for exchange in exchanges)

"""Tests for the tables and exports that jobs write in addition to the DataFrames they return."""

import ast

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from aislewise.operators.features import FEATURES
from aislewise.plans import (
    cleaning,
    clustering,
    exploration,
    files,
    incremental,
    mining,
    mining_sql,
    views_sql,
)
from aislewise.schema import CUSTOMER_SCHEMA
from tests.support import assert_same_table, to_indexed_pandas, run_sql, sql_to_pandas


@pytest.fixture
def run(spark, small_dir, tmp_path):
    return lambda job, **parameters: job(
        spark, small_dir, output_dir=str(tmp_path), **parameters
    )


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.fixture
def count(small_dir):
    return lambda query: run_sql(small_dir, f"select count(*) from ({query})")[0][
        0
    ].as_py()


def test_customer_load_reconciles_line_counts_and_is_idempotent(run, written, count):
    run(files.load_customer_files)
    loaded_count = run(files.load_customer_files).count()
    accepted_sql = "from customer_csv where file_name like '%.csv' and line_text != ''"
    accepted_file_count = count(f"select distinct file_name {accepted_sql}")
    assert (
        loaded_count + written("quarantine").count()
        == count(accepted_sql) - accepted_file_count
    )
    assert (
        written("refused_files").count()
        == count("select distinct file_name from customer_csv") - accepted_file_count
    )


def test_preview_contains_first_customers(run, written, small_dir):
    run(exploration.explore_tables)
    expected = run_sql(small_dir, "from customer_info order by row_no limit 5")
    assert_same_table(written("customer_preview").toArrow(), expected)
    assert written("basket_preview").count() == 5


def test_threshold_outliers_and_inliers_are_written_separately(run, written):
    is_removed = to_indexed_pandas(run(cleaning.threshold_outliers), "row_no")[
        "removed"
    ]
    assert list(to_indexed_pandas(written("removed"), "row_no").index) == list(
        is_removed.index[is_removed]
    )
    assert list(to_indexed_pandas(written("kept"), "row_no").index) == list(
        is_removed.index[~is_removed]
    )


def test_dbscan_outliers_are_written_separately_with_original_columns(run, written):
    is_excluded = to_indexed_pandas(run(clustering.dbscan_outlier_split))["excluded"]
    for name, mask in (("excluded", is_excluded), ("kept", ~is_excluded)):
        assert written(name).columns == CUSTOMER_SCHEMA.names
        assert list(to_indexed_pandas(written(name)).index) == list(
            is_excluded.index[mask]
        )


def test_feature_table_is_written_without_redundant_columns(run, written, count):
    is_dropped = to_indexed_pandas(
        run(cleaning.drop_redundant_features, also_drop=["gender"]), "feature"
    )["dropped"]
    assert is_dropped["birth_year"] and not is_dropped["age"]
    assert written("features").columns[1:] == [
        name for name in FEATURES if not is_dropped[name] and name != "gender"
    ]
    assert written("features").count() == count(views_sql.CUSTOMERS)


def test_imputation_fills_all_nulls_and_preserves_existing_values(
    run, written, small_dir
):
    imputed_values = to_indexed_pandas(
        run(cleaning.knn_impute), ["customer_id", "feature"]
    )["value"].unstack()
    original = sql_to_pandas(small_dir, views_sql.CUSTOMERS)[cleaning.IMPUTED_COLUMNS]
    assert (
        to_indexed_pandas(written("completed")) == original.fillna(imputed_values)
    ).all(axis=None)


def test_prepared_baskets_are_exported_as_list_literals(
    run, written, count, tmp_path, small_dir
):
    def read_csv_export(name: str) -> pd.DataFrame:
        parts = sorted((tmp_path / name).glob("*.csv"))
        return pd.concat(
            pd.read_csv(part, dtype=str, keep_default_na=False) for part in parts
        )

    goods = [row.goods for row in run(mining.prepare_baskets).collect()]
    assert sorted(
        map(ast.literal_eval, read_csv_export("baskets.csv")["goods"])
    ) == sorted(goods)
    assert len(goods) + written("quarantine").count() == count("from customer_basket")
    summary = (
        run_sql(small_dir, f"{mining_sql.ITEM_SUMMARY} order by 1")
        .to_pandas()
        .astype(str)
    )
    assert (
        read_csv_export("items_summary.csv").to_numpy().tolist()
        == summary.to_numpy().tolist()
    )


def test_dense_one_hot_matrix_matches_sparse_rows(run, written):
    rows = run(mining.basket_one_hot, segment=1).where("segment = 1").collect()
    items = to_indexed_pandas(written("vocabulary").where("segment = 1"), "position")[
        "item"
    ]
    matrix = to_indexed_pandas(
        written("matrix/band-0"), ["basket_no", "segment", "invoice_id", "customer_id"]
    )
    assert list(matrix.columns) == [
        f"{position}: {item}" for position, item in items.items()
    ]
    assert sorted(np.flatnonzero(row).tolist() for row in matrix.to_numpy()) == sorted(
        row.positions for row in rows
    )


def test_rules_are_partitioned_by_segment_and_sorted_by_descending_lift(
    run, written, count, tmp_path
):
    segments = {row.segment for row in run(mining.segment_rules).collect()}
    for segment in segments:
        assert pd.read_parquet(tmp_path / "rules" / f"segment={segment}")[
            "lift"
        ].is_monotonic_decreasing
    (excluded_counts,) = written("left_out").collect()
    assert excluded_counts.malformed == count("from customer_basket") - count(
        views_sql.BASKETS
    )
    assert excluded_counts.unlabelled == count(views_sql.BASKETS) - count(
        views_sql.SEGMENT_BASKETS
    )


def test_updates_with_null_customer_id_are_quarantined(run, written, count):
    run(incremental.upsert_customers, batches=3)
    assert written("quarantine/batch-*").count() == count(
        "from customer_updates where customer_id is null"
    )


def test_malformed_feed_invoices_are_quarantined_once(run, written, count):
    stored_count = run(incremental.stream_prepare_baskets).count()
    assert stored_count + written("quarantine/batch-*").count() == count(
        "select distinct invoice_id from basket_feed"
    )

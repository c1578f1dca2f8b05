"""Tests for profiling, exact quantiles, row numbering and salted joins."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from aislewise.operators import profiling, segments
from aislewise.operators.joins import salted_join
from aislewise.operators.ranking import with_index
from aislewise.sources.tables import create_small_df
from tests.support import collect_sorted_rows


def test_describe_handles_columns_with_at_most_one_finite_value(spark):
    df = create_small_df(
        spark, [(3.0, None), (float("inf"), float("nan"))], "one double, none double"
    )
    assert collect_sorted_rows(profiling.describe(df, df.columns)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 3, None, 3, 3, 3, 3, 3),
    ]


def test_value_on_iqr_fence_is_whisker_not_outlier(spark):
    df = create_small_df(
        spark, [(x,) for x in (-1.1, 2, 2, 3, 3, 3, 4, 4, 7)], "x double"
    )
    (stats,) = profiling.box_statistics(df, ["x"]).collect()
    assert (
        stats.q1,
        stats.q3,
        stats.lower_whisker,
        stats.upper_whisker,
        stats.outliers,
    ) == (2, 4, 2, 7, 1)


def test_histogram_puts_maximum_in_last_bin_and_constant_in_first(spark):
    df = create_small_df(spark, [(0, 5), (1, 5), (3, 5)], "x int, same int")
    result_df = profiling.histogram(df, df.columns, bins=3)
    assert collect_sorted_rows(result_df) == [
        ("same", 1, 5, 0, 3),
        ("x", 1, 0, 1, 1),
        ("x", 2, 1, 1, 1),
        ("x", 3, 2, 1, 1),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, -2.0, 0.1),
        (2.0, -4.0, 0.1),
        (3.0, -6.0, 0.1),
        (None, 1.0, 0.7),
        (4.0, -8.0, None),
    ]
    df = create_small_df(spark, rows, "a double, b double, c double")
    actual = {
        (a, b): (n, r)
        for a, b, n, r in profiling.correlations(df, df.columns).collect()
    }
    expected = pytest.approx(np.corrcoef([-2, -4, -6, 1], [0.1, 0.1, 0.1, 0.7])[0, 1])
    assert actual == {
        ("b", "a"): (4, pytest.approx(-1)),
        ("c", "a"): (3, None),
        ("c", "b"): (4, expected),
    }


def test_profile_series_requires_numeric_column(spark):
    df = create_small_df(
        spark,
        [(1, 0, 2.0, "x")],
        "customer_id bigint, segment int, age double, name string",
    )
    with pytest.raises(ValueError, match="No numeric column"):
        segments.profile_series(df, "segment", exclude=["age"])


def test_spend_shares_are_null_when_total_spend_is_zero(spark):
    df = create_small_df(
        spark, [(1, 5.0), (2, -5.0), (2, None), (2, 0.0)], "segment int, spend double"
    )
    result_df = segments.spend_shares(df, ["spend"], "segment")
    assert collect_sorted_rows(result_df) == [
        (1, 1, 5, 25, None, None),
        (2, 3, -5, 75, None, None),
    ]


def test_single_cluster_labellings_have_perfect_agreement(spark):
    df = create_small_df(spark, [(4, 0)] * 3, "segment int, cluster int")
    assert collect_sorted_rows(
        segments.compare_labellings(df, "segment", "cluster")
    ) == [(4, 0, 3, 1, True, 1)]


def test_with_index_numbers_groups_consecutively_across_partitions(
    spark, no_coalescing
):
    df = spark.range(1000).selectExpr("id", "int(id >= 900) as key")
    indexed_df = with_index(df, "place", [F.desc("id")], by=["key"])
    assert dict(indexed_df.select("id", "place").collect()) == {
        n: (899 if n < 900 else 999) - n for n in range(1000)
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    facts = spark.range(0, 3000, 1, 8).selectExpr(
        "case id % 3 when 0 then 6 when 1 then id end as key"
    )
    lookup = spark.range(1000).selectExpr("id - id % 2 as key", "id as value")
    assert collect_sorted_rows(
        salted_join(facts, lookup, ["key"], how)
    ) == collect_sorted_rows(facts.join(lookup, "key", how))


def test_salted_join_balances_duplicate_hot_key_rows_across_partitions(
    spark, no_coalescing
):
    facts = spark.range(0, 24_000, 1, 8).selectExpr("if(id % 3 = 0, 7, id) as key")
    joined_df = salted_join(facts, spark.range(24_000).toDF("key"), ["key"])
    partition_sizes = np.bincount(joined_df.select(F.spark_partition_id()).toArrow()[0])
    assert partition_sizes.sum() == 24_000 and partition_sizes.max() < 1.2 * 24_000 / 8

"""Clustering tests on small hand-computed cases and synthetic datasets with known results."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from aislewise.operators import segments
from aislewise.operators.clustering import centres, kmeans
from aislewise.operators.clustering.centres import Centres, assign_to_nearest
from aislewise.operators.clustering.silhouette_bounds import estimate_mean_silhouettes
from aislewise.operators.clustering.similarity_graphs import RadiusGraph
from aislewise.operators.spatial.cells import BlockingConfig
from aislewise.operators.spatial.points import feature_points
from aislewise.sources.storage import ScratchSpace
from aislewise.sources.tables import create_small_df
from tests import brute_force
from tests.support import to_indexed_pandas, make_point_table, collect_sorted_rows


def test_kmeans_inertia_including_more_clusters_than_points(spark):
    fit_k1, fit_k2, fit_k9 = kmeans.fit_kmeans(
        make_point_table(spark, [0, 1, 4, 6]), [1, 2, 9]
    )
    assert (fit_k1.inertia, fit_k2.inertia, fit_k9.inertia) == (22.75, 2.5, 0)
    assert sorted(fit_k2.centres.ravel()) == [0.5, 5] and len(fit_k9.centres) == 4


def test_kmeans_finds_rare_distinct_points_among_duplicates(spark):
    points = np.zeros(2000)
    points[[700, 1500, 1999]] = 1, 2, 3
    labels = to_indexed_pandas(
        kmeans.kmeans_labels(make_point_table(spark, points), 4), "id"
    )["cluster"]
    assert_array_equal(labels, points)


def test_kmeans_is_independent_of_partitioning(spark):
    points_df = make_point_table(spark, np.random.default_rng(0).normal(size=(300, 2)))
    assert collect_sorted_rows(
        kmeans.kmeans_labels(points_df, 3)
    ) == collect_sorted_rows(kmeans.kmeans_labels(points_df.coalesce(1), 3))


def test_empty_cluster_centre_is_unchanged(spark):
    (fit,) = kmeans.refine_centres(
        make_point_table(spark, [0, 1, 4, 6]), [np.array([[0.0], [1.0], [50.0]])]
    )
    assert fit.centres.ravel().tolist() == [0.5, 5, 50]


def test_centroid_table_averages_columns_excluded_from_fit(spark):
    rows = [(9, 0, 100.0, "a"), (8, 1, None, "b"), (7, 4, 1.0, "c"), (6, 6, 3.0, "d")]
    df = create_small_df(
        spark,
        rows,
        "customer_id bigint, `spend.total` int, latitude double, name string",
    )
    assert collect_sorted_rows(kmeans.centroid_table(df, 2, exclude=["latitude"])) == [
        (0, 2, 5, 2),
        (1, 2, 0.5, 100),
    ]


def test_feature_points_error_lists_columns_with_missing_values(spark):
    df = create_small_df(
        spark,
        [(1, 1.0, None, float("nan"))],
        "customer_id bigint, a double, b double, c double",
    )
    with pytest.raises(ValueError, match="missing values: b, c"):
        feature_points(df)


def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_label(spark):
    labelled_df = create_small_df(
        spark, [(10.0, 7), (-1.0, 2), (1.0, 2), (99.0, None)], "x double, cluster int"
    )
    unlabelled_df = create_small_df(spark, [(1.0,), (5.0,), (9.0,)], "x double")
    assert sorted(assign_to_nearest(unlabelled_df, labelled_df, ["x"]).collect()) == [
        (1, 2, 1),
        (5, 2, 5),
        (9, 7, 1),
    ]
    with pytest.raises(ValueError, match="No customer has a label"):
        assign_to_nearest(unlabelled_df, labelled_df.where("cluster is null"), ["x"])
    with pytest.raises(ValueError, match="Unknown columns: cluster"):
        assign_to_nearest(unlabelled_df, unlabelled_df, ["x"])


def test_centres_round_trip_through_table(spark):
    restored = Centres.from_table(
        Centres(np.array([7, 2]), np.array([[0.1], [1 / 3]])).to_table(spark)
    )
    assert restored.labels.tolist() == [2, 7] and restored.points.tolist() == [
        [1 / 3],
        [0.1],
    ]


def test_relabelling_swaps_and_merges_without_chaining(spark):
    df = create_small_df(
        spark, [(label, label) for label in range(5)], "old int, cluster int"
    )
    relabelled_df = segments.relabel(df, {0: 2, 1: 0, 2: 1, 4: 3}, "cluster")
    assert collect_sorted_rows(relabelled_df) == [
        (0, 2),
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 3),
    ]


def test_radius_graph_random_walk_matches_dense_gaussian_graph(spark):
    rng = np.random.default_rng(0)
    points = rng.uniform(0, [40, 4], size=(400, 2))
    vectors = rng.normal(size=(400, 3))
    points[300:], vectors[300:], pivot_ids = (
        points[0],
        vectors[0],
        np.arange(400) % 3 * (np.arange(400) < 300),
    )
    with ScratchSpace(spark) as scratch:
        graph = RadiusGraph.of(
            make_point_table(spark, points),
            1.0,
            scratch,
            BlockingConfig(min_cell_rows=50),
        )
        result = to_indexed_pandas(
            graph.walk(make_point_table(spark, vectors), 3, [0.25]), "id"
        )
        pivot_weights = graph.between(
            create_small_df(spark, enumerate(pivot_ids), "id bigint, pivot int")
        ).toPandas()

    weights = brute_force.gaussian_graph(points)
    membership = np.eye(3)[pivot_ids]
    transition = weights / weights.sum(axis=1, keepdims=True)
    assert_allclose(
        np.stack(result["walked"]),
        (transition @ (transition @ vectors - 0.25 * vectors))[:300],
        atol=1e-6,
    )
    assert result["degree"].sum() == pytest.approx(weights.sum())
    assert_allclose(
        pivot_weights.pivot_table("weight", "pivot", "other_pivot", "sum"),
        membership.T @ weights @ membership,
    )


@pytest.mark.parametrize(
    "clusters, max_error", [(3, 0.02), (3, 0.002), (40, 0.02), (200, 0.02)]
)
def test_estimated_silhouettes_stay_within_error_bound_across_cluster_counts(
    spark, clusters, max_error
):
    points = np.random.default_rng(clusters).standard_t(3, size=(4000, 6))
    points[3000:] = 0
    labels = brute_force.distance_matrix(points[:clusters], points).argmin(axis=0)
    df = create_small_df(
        spark,
        zip(range(4000), points.tolist(), labels),
        "id bigint, point array<double>, cluster int",
    )
    result = to_indexed_pandas(
        estimate_mean_silhouettes(df, "cluster", max_error), "cluster"
    )
    exact = np.bincount(labels, brute_force.silhouettes(points, labels)) / np.bincount(
        labels
    )
    assert_allclose(result["silhouette"], exact, rtol=0, atol=max_error)

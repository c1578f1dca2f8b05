"""Tests for jobs with no SQL equivalent: exact jobs must match brute force, approximate jobs must meet error bounds."""

import csv
import io
import re
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from aislewise.operators.features import BIRTH_DATE_COLUMNS
from aislewise.operators.quality import CAPS
from aislewise.plans import (
    cleaning,
    cleaning_sql,
    clustering,
    exploration,
    files,
    mining,
    mining_sql,
    views_sql,
)
from aislewise.schema import (
    CUSTOMER_NUMERIC_COLUMNS,
    CUSTOMER_SCHEMA,
    LOCATION_COLUMNS,
    SPEND_COLUMNS,
)
from tests import brute_force
from tests.support import (
    assert_same_table,
    to_indexed_pandas,
    run_sql,
    spending_matrix,
    sql_to_pandas,
)


@cache
def ward_linkage(data_dir: str) -> list[tuple]:
    return brute_force.ward_linkage(spending_matrix(data_dir)[1])


@cache
def listed_segments(data_dir: str) -> np.ndarray:
    """Return each customer's segment, or NaN if the customer is not in customer_segments."""
    return (
        sql_to_pandas(data_dir, "from customer_segments")["segment"]
        .reindex(spending_matrix(data_dir)[0])
        .to_numpy()
    )


@cache
def prepared(data_dir: str) -> tuple[pd.Series, pd.DataFrame, pd.DataFrame]:
    """Return each customer's outlier status and imputed features, both unscaled and scaled."""
    features = sql_to_pandas(data_dir, cleaning_sql.FEATURE_TABLE)
    within_caps = ~(features[list(CAPS)] > pd.Series(CAPS)).any(axis=1)
    reference = features[within_caps].to_numpy()
    imputed = pd.DataFrame(
        brute_force.knn_impute(features.to_numpy(), reference, 5),
        features.index,
        features.columns,
    )
    scaled = brute_force.min_max_scale(imputed, reference)
    status = pd.Series("over_cap", features.index)
    status[within_caps] = np.where(
        brute_force.dbscan(scaled[within_caps].to_numpy(), 1.1, 5)[0] < 0,
        "noise",
        "kept",
    )
    return (
        status,
        imputed.drop(columns=list(BIRTH_DATE_COLUMNS)),
        scaled.drop(columns=list(BIRTH_DATE_COLUMNS)),
    )


def get_clustering_features(features: pd.DataFrame) -> np.ndarray:
    return features.drop(
        columns=["has_loyalty_card", "gender", *LOCATION_COLUMNS]
    ).to_numpy()


def run_customer_job(job, spark, data_dir: str, **parameters) -> pd.DataFrame:
    result = to_indexed_pandas(job(spark, data_dir, **parameters))
    assert_array_equal(result.index, spending_matrix(data_dir)[0])
    return result


def assert_canonical_labels(labels: np.ndarray, num_clusters: int) -> None:
    assert_array_equal(labels, brute_force.relabel_by_first_appearance(labels))
    assert labels.max() + 1 == num_clusters


def assert_duplicates_share_cluster(points: np.ndarray, labels: np.ndarray) -> None:
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )


def assert_good_kmeans(
    points: np.ndarray, labels: np.ndarray, linkage: list[tuple]
) -> None:
    assert_canonical_labels(labels, 10)
    assert_duplicates_share_cluster(points, labels)
    nearest = brute_force.distance_matrix(
        points, brute_force.cluster_means(points, labels)
    ).argmin(axis=1)
    assert np.mean(nearest == labels) >= 0.99
    assert brute_force.inertia(points, labels) <= 1.35 * brute_force.inertia(
        points, brute_force.cut(linkage, 10)
    )


def validate_and_assign_centres(
    data_dir: str, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    points = spending_matrix(data_dir)[1]
    distances = brute_force.distance_matrix(points, centres)
    labels = distances.argmin(axis=1)
    inertia = np.square(distances.min(axis=1)).sum()
    assert (
        np.linalg.norm(
            brute_force.cluster_means(points, labels) - centres, axis=1
        ).max()
        <= 0.01
    )
    assert inertia <= 1.35 * brute_force.inertia(
        points, brute_force.cut(ward_linkage(data_dir), len(centres))
    )
    return labels, inertia


@pytest.fixture
def points(data_dir):
    return spending_matrix(data_dir)[1]


@pytest.fixture(scope="session")
def preparation_dir(data_dir, tmp_path_factory):
    """Return an output directory shared across jobs so that customer preparation runs only once."""
    return str(tmp_path_factory.mktemp("prepared"))


def test_scan_customer_files_matches_pandas(spark, data_dir):
    def parse_fields(line: str) -> list[str]:
        return [] if line.count('"') % 2 else next(csv.reader([line]))

    lines = run_sql(
        data_dir, "from customer_csv where file_name like '%.csv' order by line_id"
    ).to_pandas()
    csv_buffer = io.StringIO()
    for name, (header, *records) in lines.groupby("file_name")["line_text"]:
        valid_records = [
            parse_fields(line)
            for line in records
            if line != header and len(parse_fields(line)) == len(parse_fields(header))
        ]
        csv.writer(csv_buffer).writerows(
            [name, *record[-len(CUSTOMER_SCHEMA) :]] for record in valid_records
        )
    expected = pd.read_csv(
        io.StringIO(csv_buffer.getvalue()), names=["file_name", *CUSTOMER_SCHEMA.names]
    )
    assert_same_table(
        files.scan_customer_files(spark, data_dir).toArrow(),
        pa.Table.from_pandas(expected),
    )


def test_dbscan_clusters(spark, data_dir, points):
    result, (labels, _) = run_customer_job(
        clustering.dbscan_clusters, spark, data_dir
    ), brute_force.dbscan(points, 0.12, 5)
    assert_array_equal(result["cluster_dbscan"], labels)
    assert_array_equal(result["is_outlier_dbscan"], labels < 0)


def test_dbscan_eps_sweep(spark, data_dir, points):
    expected = []
    for step, eps in enumerate((0.06, 0.09, 0.12, 0.15)):
        labels, is_core = brute_force.dbscan(points, eps, 5)
        expected.append(
            (step, eps, labels.max() + 1, is_core.sum(), np.sum(labels < 0))
        )
    assert sorted(clustering.dbscan_eps_sweep(spark, data_dir).collect()) == expected


def test_approx_dbscan_clusters_are_bounded_by_lower_and_upper_eps(
    spark, data_dir, points
):
    labels = run_customer_job(clustering.approx_dbscan_clusters, spark, data_dir)[
        "cluster_dbscan"
    ].to_numpy()
    (lower_labels, lower_core), (upper_labels, upper_core) = (
        brute_force.dbscan(points, eps, 5) for eps in (0.108, 0.132)
    )
    assert (labels[upper_labels < 0] < 0).all() and (
        labels[lower_labels >= 0] >= 0
    ).all()
    for finer, coarser in ((lower_labels, labels), (labels, upper_labels)):
        assert len(set(zip(finer[lower_core], coarser[lower_core]))) == len(
            set(finer[lower_core])
        )
    is_core_neighbour = (
        (brute_force.distance_matrix(points) <= 0.132)
        & upper_core
        & (labels[:, None] == labels)
    )
    assert is_core_neighbour.any(axis=1)[labels >= 0].all()
    assert_array_equal(
        labels[labels >= 0],
        brute_force.relabel_by_first_appearance(labels[labels >= 0]),
    )


def test_approx_neighbour_graph_meets_recall_threshold(spark, data_dir, points):
    ids = spending_matrix(data_dir)[0]
    distances = brute_force.distance_matrix(points)
    result = to_indexed_pandas(
        clustering.approx_neighbour_graph(spark, data_dir), ["customer_id", "position"]
    )
    assert list(result.index) == [
        (customer_id, position) for customer_id in ids for position in range(1, 11)
    ]
    neighbour_indices = np.searchsorted(ids, result["neighbour_id"]).reshape(-1, 10)
    neighbour_distances = result["distance"].to_numpy().reshape(-1, 10)
    assert all(
        len({row, *neighbours}) == 11
        for row, neighbours in enumerate(neighbour_indices)
    )
    assert_allclose(
        neighbour_distances,
        np.take_along_axis(distances, neighbour_indices, axis=1),
        atol=1e-12,
    )
    assert (np.diff(neighbour_distances) >= 0).all()
    assert np.mean(neighbour_distances <= np.sort(distances)[:, [10]] + 1e-9) >= 0.9


def test_approx_knn_impute_meets_donor_recall_threshold(spark, data_dir):
    customers = sql_to_pandas(data_dir, views_sql.CUSTOMERS)[cleaning.IMPUTED_COLUMNS]
    scaled = brute_force.min_max_scale(customers.to_numpy(), customers.to_numpy())
    donor_hits = []
    rows = cleaning.approx_knn_impute(spark, data_dir).collect()
    assert (
        len({row[:2] for row in rows}) == len(rows) == customers.isna().to_numpy().sum()
    )
    for customer_id, feature, donor_ids, value in rows:
        distances = pd.Series(
            brute_force.donor_distances(
                scaled[customers.index.get_loc(customer_id)], scaled
            ),
            customers.index,
        )
        candidate_distances = distances[
            customers[feature].notna() & np.isfinite(distances)
        ]
        assert np.isnan(customers.at[customer_id, feature])
        assert donor_ids == sorted(set(donor_ids)) and len(donor_ids) == min(
            5, len(candidate_distances)
        )
        assert value == pytest.approx(
            customers.loc[donor_ids or customers.index, feature].mean()
        )
        donor_hits.extend(
            candidate_distances[donor_ids]
            <= candidate_distances.nsmallest(5).max() + 1e-9
        )
    assert np.mean(donor_hits) >= 0.8


def test_kmeans_clusters(spark, data_dir, points):
    result = run_customer_job(clustering.kmeans_clusters, spark, data_dir)
    labels = result["cluster"].to_numpy()
    assert_good_kmeans(points, labels, ward_linkage(data_dir))
    centroid_distances = np.linalg.norm(
        points - brute_force.cluster_means(points, labels)[labels], axis=1
    )
    assert_allclose(result["distance"], centroid_distances, atol=1e-9)


def test_kmeans_centroids(spark, data_dir):
    result = to_indexed_pandas(clustering.kmeans_centroids(spark, data_dir), "cluster")
    labels, _ = validate_and_assign_centres(
        data_dir, result[list(SPEND_COLUMNS)].to_numpy()
    )
    assert_canonical_labels(labels, 10)
    assert_array_equal(result["size"], np.bincount(labels))
    locations = sql_to_pandas(data_dir, views_sql.CUSTOMERS)[list(LOCATION_COLUMNS)]
    assert_allclose(result[list(LOCATION_COLUMNS)], locations.groupby(labels).mean())


def test_kmeans_warm_start(spark, data_dir, points):
    old_segments = listed_segments(data_dir)
    segments = np.unique(old_segments[~np.isnan(old_segments)])
    has_segment = ~np.isnan(old_segments)
    centres = brute_force.cluster_means(points[has_segment], old_segments[has_segment])
    labels = None
    while not np.array_equal(
        labels, nearest := brute_force.distance_matrix(centres, points).argmin(axis=0)
    ):
        labels = nearest
        centres[np.unique(labels)] = brute_force.cluster_means(points, labels)
    result = run_customer_job(clustering.kmeans_warm_start, spark, data_dir)
    assert_array_equal(result["old_segment"], old_segments)
    assert_array_equal(result["segment"], segments[labels])
    assert_allclose(
        result["distance"], np.linalg.norm(points - centres[labels], axis=1), atol=1e-9
    )


def test_elbow_curve(spark, data_dir, points):
    rows = sorted(clustering.elbow_curve(spark, data_dir).collect())
    assert [(row.k, len(row.centres)) for row in rows] == [(k, k) for k in range(1, 11)]
    assert_allclose(rows[0].centres, [points.mean(axis=0)])
    for row in rows:
        assert row.inertia == pytest.approx(
            validate_and_assign_centres(data_dir, np.array(row.centres))[1]
        )


def test_kmeans_silhouette(spark, data_dir, points):
    rows = sorted(clustering.kmeans_silhouette(spark, data_dir).collect())
    assert [(row.k, len(row.centres)) for row in rows] == [(k, k) for k in range(2, 11)]
    for row in rows:
        labels, _ = validate_and_assign_centres(data_dir, np.array(row.centres))
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=1e-9
        )


def test_ward_linkage(spark, data_dir):
    result = to_indexed_pandas(
        clustering.ward_linkage(spark, data_dir, line=5), "merge_no"
    )
    expected = ward_linkage(data_dir)
    assert_array_equal(result.index, np.arange(len(expected)))
    assert_allclose(result.drop(columns="above_line"), expected, rtol=0, atol=1e-9)
    assert result["distance"].is_monotonic_increasing
    assert_array_equal(result["above_line"], result["distance"] > 5)


def test_approx_ward_clusters_inertia_is_close_to_exact(
    spark, data_dir, points, tmp_path
):
    result = run_customer_job(
        clustering.approx_ward_clusters, spark, data_dir, output_dir=str(tmp_path)
    )
    labels = result["cluster"].to_numpy()
    exact_labels = brute_force.cut(ward_linkage(data_dir), 8)
    assert_canonical_labels(labels, 8)
    assert_duplicates_share_cluster(points, labels)
    assert brute_force.inertia(points, labels) <= 1.15 * brute_force.inertia(
        points, exact_labels
    )

    merges = pd.read_parquet(tmp_path / "top_merges").sort_values("merge_no")
    assert len(merges) == 7 and merges["size"].iloc[-1] == len(points)
    between_cluster_inertia = brute_force.inertia(
        points, np.zeros(len(points))
    ) - brute_force.inertia(points, labels)
    assert np.square(merges["height"]).sum() / 2 == pytest.approx(
        between_cluster_inertia
    )


def test_spectral_clusters_graph_cut_is_near_optimal(spark, data_dir, points):
    labels = run_customer_job(clustering.spectral_clusters, spark, data_dir)[
        "cluster"
    ].to_numpy()
    assert_canonical_labels(labels, 10)
    assert brute_force.excess_cut(brute_force.neighbour_graph(points, 9), labels) <= 0.3


def test_spectral_rbf_clusters_graph_cut_is_near_optimal(spark, data_dir, points):
    labels = run_customer_job(clustering.spectral_rbf_clusters, spark, data_dir)[
        "cluster"
    ].to_numpy()
    assert 5 <= len(set(labels)) <= 10
    assert_canonical_labels(labels, len(set(labels)))
    assert brute_force.excess_cut(brute_force.gaussian_graph(points), labels) <= 0.15


def test_umap_embedding_preserves_local_structure(spark, data_dir, points):
    result = run_customer_job(clustering.umap_embedding, spark, data_dir)
    embedding = result[["x", "y"]].to_numpy()
    assert_array_equal(result["segment"], listed_segments(data_dir))
    assert np.isfinite(embedding).all()
    assert brute_force.trustworthiness(points, embedding, 15) >= 0.92


def test_approx_quantiles(spark, data_dir):
    customers = run_sql(data_dir, views_sql.CUSTOMER_ROWS).to_pandas()
    result = to_indexed_pandas(exploration.approx_quantiles(spark, data_dir), "feature")
    assert list(result.index) == sorted(CUSTOMER_NUMERIC_COLUMNS)
    probabilities = np.array([0.25, 0.5, 0.75, 0.99])
    for feature, n, *estimates in result.itertuples():
        values = np.sort(customers[feature].dropna())
        ranks = np.clip(
            [
                np.floor((probabilities - 0.002) * n),
                np.ceil((probabilities + 0.002) * n + 1),
            ],
            1,
            n,
        )
        lower_bounds, upper_bounds = values[ranks.astype(int) - 1]
        assert (
            n == len(values)
            and (lower_bounds <= estimates).all()
            and (estimates <= upper_bounds).all()
        )


def test_approx_items_summary(spark, data_dir):
    all_baskets_sql = views_sql.parse_baskets(
        "from customer_basket union all by name from basket_feed"
    )
    exact = (
        run_sql(data_dir, mining_sql.item_summary(all_baskets_sql, "item"))
        .to_pandas()
        .set_index("item")
        .sort_index()
    )
    result = to_indexed_pandas(mining.approx_items_summary(spark, data_dir), "item")
    assert_array_equal(result.index, exact.index)
    assert ((result - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_approx_frequent_itemsets(spark, data_dir):
    exact = run_sql(
        data_dir, mining_sql.itemsets(mining_sql.ALL_BASKETS, one_in=125)
    ).to_pylist()
    supports = {tuple(row["itemset"]): row["baskets"] / row["total"] for row in exact}
    result = {
        tuple(itemset): support
        for itemset, support in mining.approx_frequent_itemsets(
            spark, data_dir
        ).collect()
    }
    assert (
        {itemset for itemset, support in supports.items() if support >= 0.012}
        <= set(result)
        <= set(supports)
    )
    assert result == pytest.approx(
        {itemset: supports[itemset] for itemset in result}, rel=0.05, abs=0.002
    )


@cache
def final_clusters(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return Ward cluster labels for non-outlier customers, before and after relabelling."""
    status, _, scaled = prepared(data_dir)
    labels = brute_force.cut(
        brute_force.ward_linkage(get_clustering_features(scaled[status == "kept"])), 8
    )
    return labels, np.array([2, 0, 1, 3, 3, 5, 6, 7])[labels]


def parse_valid_lines(data_dir: str, table_name: str, schema) -> list[tuple]:
    """Return the line ID and typed fields of each valid line, parsed with Python's CSV reader."""
    numeric_parsers = {
        "bigint": (int, r"[+-]?\d+"),
        "double": (float, r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"),
    }
    field_parsers = [
        numeric_parsers.get(field.dataType.simpleString(), (str, "(?s).*"))
        for field in schema
    ]
    null_values = {"", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"}
    rows = []
    lines = run_sql(
        data_dir, f"from {table_name} where file_name like '%.csv' order by line_id"
    ).to_pandas()
    for _, file_lines in lines.groupby("file_name"):
        header, *records = (
            [] if line.count('"') % 2 else next(csv.reader([line]))
            for line in file_lines["line_text"]
        )
        for line_id, record in zip(file_lines["line_id"][1:], records):
            cells = list(zip(record[-len(schema) :], field_parsers))
            if len(record) == len(header) and all(
                x in null_values or re.fullmatch(pattern, x)
                for x, (_, pattern) in cells
            ):
                rows.append(
                    (
                        line_id,
                        *[
                            None if x in null_values else cast(x)
                            for x, (cast, _) in cells
                        ],
                    )
                )
    return rows


def test_profile_enriched_customers(spark, data_dir):
    customers = sql_to_pandas(data_dir, cleaning_sql.REPAIRED_CUSTOMERS).select_dtypes(
        "number"
    )
    result = {
        row.feature: row
        for row in exploration.profile_enriched_customers(spark, data_dir).collect()
    }
    assert len(result) == 27
    for i, (name, column) in enumerate(customers.items()):
        row, values = result[name], column.dropna()
        assert_allclose(row[1:9], values.describe())
        assert_allclose(
            np.array(row.correlations, float), customers.corr()[name][:i], atol=1e-9
        )
        if name in exploration.DISCRETE_COLUMNS:
            counts = values.value_counts().sort_index()
            assert row[9:15] == (
                None,
                None,
                None,
                None,
                counts.index.tolist(),
                counts.tolist(),
            )
        else:
            inliers = values[
                values.between(
                    row.q1 - 1.5 * (row.q3 - row.q1), row.q3 + 1.5 * (row.q3 - row.q1)
                )
            ]
            bins = np.minimum(
                30 * (values - values.min()) / (values.max() - values.min()), 29
            ).astype(int)
            counts = np.bincount(bins, minlength=30).tolist()
            assert row[9:15] == (
                inliers.min(),
                inliers.max(),
                len(values) - len(inliers),
                counts,
                None,
                None,
            )

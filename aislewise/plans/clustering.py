"""Jobs that cluster customers by spending.

Each customer is a vector of ten absolute spend values, with missing values set to 0 and each feature scaled to [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.clustering import dbscan, kmeans, silhouette, ward
from aislewise.operators.clustering.centres import Centres, nearest_centre_per_model
from aislewise.operators.clustering.density_tree import radius_sweep
from aislewise.operators.clustering.kmeans import SEED
from aislewise.operators.clustering.spectral import spectral_labels
from aislewise.operators.clustering.umap import umap_layout
from aislewise.operators.spatial.cells import BlockingConfig
from aislewise.operators.spatial.neighbours import neighbour_pairs
from aislewise.operators.spatial.points import restore_key_column
from aislewise.plans import views
from aislewise.schema import CUSTOMER_ID, LOCATION_COLUMNS
from aislewise.session import run_concurrently
from aislewise.sources.outputs import Outputs
from aislewise.sources.storage import materialize

EPS = 0.12
MIN_POINTS = 5


def neighbour_graph(
    spark: SparkSession, data_dir: str, *, neighbours: int = 10
) -> DataFrame:
    """Find each customer's nearest neighbours by spending."""
    return restore_key_column(
        neighbour_pairs(views.spending_points(spark, data_dir), neighbours)
    )


def approx_neighbour_graph(
    spark: SparkSession, data_dir: str, *, neighbours: int = 10, slack: float = 1.0
) -> DataFrame:
    """Find each customer's neighbours with a cheaper approximate search that may miss some of the nearest."""
    return restore_key_column(
        neighbour_pairs(views.spending_points(spark, data_dir), neighbours, slack)
    )


def dbscan_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    eps: float = EPS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Cluster customers with DBSCAN, and flag noise points as outliers."""
    labels = dbscan.dbscan(views.spending_points(spark, data_dir), eps, min_points)
    return restore_key_column(labels).selectExpr(
        CUSTOMER_ID,
        "cluster as cluster_dbscan",
        f"cluster = {dbscan.NOISE} as is_outlier_dbscan",
    )


def approx_dbscan_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    eps: float = EPS,
    min_points: int = MIN_POINTS,
    slack: float = 0.1,
) -> DataFrame:
    """Cluster customers with approximate DBSCAN, using a tolerance on ``eps`` to skip most work in dense regions."""
    labels = dbscan.approximate_dbscan(
        views.spending_points(spark, data_dir), eps, min_points, slack
    )
    return restore_key_column(labels).withColumnRenamed("cluster", "cluster_dbscan")


def dbscan_radius_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    core_shares: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99),
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Find the ``eps`` at which each given fraction of customers are core points, to choose values for a sweep."""
    return dbscan.radius_profile(
        views.spending_points(spark, data_dir), core_shares, min_points
    )


def dbscan_eps_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    radii: Sequence[float] = (0.06, 0.09, 0.12, 0.15),
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Count DBSCAN clusters, core points and outliers at each radius, to tune ``eps``."""
    return radius_sweep(views.spending_points(spark, data_dir), radii, min_points)


def dbscan_outlier_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    eps: float = EPS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Write DBSCAN outliers and inliers to separate tables, and return an ``excluded`` flag for each customer."""
    outputs = Outputs(spark, output_dir, "dbscan_outlier_split")
    noise = restore_key_column(
        dbscan.noise_ids(views.spending_points(spark, data_dir), eps, min_points)
    )
    flagged = views.customers(spark, data_dir).join(
        noise.withColumn("excluded", F.lit(True)), CUSTOMER_ID, "left"
    )
    flagged = materialize(flagged.fillna({"excluded": False}))
    run_concurrently(
        spark,
        lambda: outputs.write("kept", flagged.filter("not excluded").drop("excluded")),
        lambda: outputs.write("excluded", flagged.filter("excluded").drop("excluded")),
    )
    return flagged.select(CUSTOMER_ID, "excluded")


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    clusters: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Return each customer's k-means cluster and distance to its centre, and save the centres and scaler."""
    outputs = Outputs(spark, output_dir, "kmeans_clusters")
    points, scaler = views.spending_points_and_scaler(spark, data_dir)
    assignments, centres = kmeans.kmeans_assignments(points, clusters, seed)
    run_concurrently(
        spark,
        lambda: outputs.write("centres", centres.to_table(spark)),
        lambda: outputs.write("scaler", scaler.to_table(spark)),
    )
    return restore_key_column(assignments)


def kmeans_centroids(
    spark: SparkSession, data_dir: str, *, clusters: int = 10, seed: int = SEED
) -> DataFrame:
    """Return each k-means cluster's centre, size and mean location. Location is excluded from the fit."""
    scaled, _ = views.scaled_spending(spark, data_dir, keep=LOCATION_COLUMNS)
    return kmeans.centroid_table(scaled, clusters, exclude=LOCATION_COLUMNS, seed=seed)


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the segments by warm-starting k-means from their current centres, so labels keep their meaning."""
    points = views.with_segment(
        views.spending_points(spark, data_dir), spark, data_dir, "left"
    )
    points = materialize(points.withColumnRenamed("segment", "old_segment"))
    initial_centres = Centres.of_groups(points, "old_segment")
    (model,) = kmeans.refine_centres(points, [initial_centres.points])
    assignments = Centres(initial_centres.labels, model.centres).assign(
        points, "segment"
    )
    return restore_key_column(assignments).drop("point")


def elbow_curve(
    spark: SparkSession, data_dir: str, *, max_clusters: int = 10, seed: int = SEED
) -> DataFrame:
    """Compute k-means inertia for 1 to ``max_clusters`` clusters, to choose k by the elbow method."""
    k_values = range(1, max_clusters + 1)
    return kmeans.build_elbow_table(
        spark,
        k_values,
        kmeans.fit_kmeans(views.spending_points(spark, data_dir), k_values, seed),
    )


def kmeans_silhouette(
    spark: SparkSession, data_dir: str, *, max_clusters: int = 10, seed: int = SEED
) -> DataFrame:
    """Compute the exact mean silhouette score of k-means for 2 to ``max_clusters`` clusters, to choose k."""
    points = views.spending_points(spark, data_dir)
    k_values = range(2, max_clusters + 1)
    models = kmeans.fit_kmeans(points, k_values, seed)
    scores = silhouette.mean_silhouettes(
        points, nearest_centre_per_model([model.centres for model in models]), k_values
    )
    scored_models = scores.join(
        kmeans.build_elbow_table(spark, k_values, models),
        F.col("k") == F.col("model") + k_values.start,
    )
    return scored_models.select("k", "silhouette", "centres")


def ward_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int | None = 8,
    line: float | None = None,
    blocking: BlockingConfig = ward.BLOCKING,
) -> DataFrame:
    """Cluster customers with exact Ward linkage, cutting by cluster count or, if set, at the distance ``line``."""
    tree = ward.WardTree.fit(views.spending_points(spark, data_dir), blocking)
    return restore_key_column(tree.cut(clusters) if line is None else tree.cut_at(line))


def ward_linkage(
    spark: SparkSession,
    data_dir: str,
    *,
    line: float = 27.0,
    blocking: BlockingConfig = ward.BLOCKING,
) -> DataFrame:
    """Return the exact Ward linkage table for a dendrogram, flagging merges above the distance threshold ``line``."""
    merges = ward.WardTree.fit(
        views.spending_points(spark, data_dir), blocking
    ).linkage()
    return merges.withColumn("above_line", F.col("distance") > line)


def approx_ward_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    clusters: int = 8,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers in a few scans with Ward linkage on micro-clusters, and write the merges above the cut."""
    labels, merges = ward.approximate_ward(
        views.spending_points(spark, data_dir), clusters, seed
    )
    Outputs(spark, output_dir, "approx_ward_clusters").write(
        "top_merges", merges.coalesce(1)
    )
    return restore_key_column(labels)


def spectral_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 10,
    similarity: str = "nearest_neighbors",
    labelling: str = "kmeans",
    seed: int = SEED,
) -> DataFrame:
    """Run spectral clustering on customers, using their nearest-neighbour graph by default."""
    points = views.spending_points(spark, data_dir)
    return restore_key_column(
        spectral_labels(points, clusters, similarity, labelling, seed=seed)
    )


def spectral_rbf_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 10,
    labelling: str = "discretize",
    seed: int = SEED,
) -> DataFrame:
    """Run spectral clustering on customers, using pairwise Gaussian (RBF) similarity."""
    return spectral_clusters(
        spark,
        data_dir,
        clusters=clusters,
        similarity="rbf",
        labelling=labelling,
        seed=seed,
    )


def umap_embedding(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 15,
    min_dist: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Compute a 2D UMAP embedding of customers. Segment labels are included only for colouring plots."""
    embedding = umap_layout(
        views.spending_points(spark, data_dir), neighbours, min_dist, seed
    )
    return restore_key_column(
        views.with_segment(embedding, spark, data_dir, "left")
    ).select(CUSTOMER_ID, "segment", "x", "y")

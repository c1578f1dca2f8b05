"""k-means clustering for one or more values of k at once.

MLlib's estimator needs a separate series of scans per model, does not accept initial centres, and gives results that
depend on partitioning. Here each scan updates all requested models, and each model is initialised from the best of
several trials on micro-clusters, so only a few full table scans are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.sql import quoted
from aislewise.operators.clustering.centres import Centres, MicroClusters
from aislewise.operators.spatial import arrays
from aislewise.operators.spatial.points import feature_points, sum_over_batches
from aislewise.schema import CUSTOMER_ID, numeric_columns, exclude_columns
from aislewise.sources.tables import create_small_df

SEED = 42
MAX_ITERATIONS = 300
INIT_TRIALS = 8
INIT_TRIAL_ITERATIONS = 25
# A fit has converged when at most this fraction of each cluster's members is newly assigned to it.
CONVERGENCE_TOLERANCE = 0.002


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres and the statistics from one assignment pass."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    newcomers: np.ndarray
    inertia: float

    def means(self) -> np.ndarray:
        """Return the mean of each cluster, or its current centre if the cluster is empty."""
        sizes = self.sizes[:, None]
        return np.where(sizes > 0, self.sums / np.maximum(sizes, 1), self.centres)


def fit_kmeans(
    points: DataFrame, k_values: Sequence[int], seed: int = SEED
) -> list[KMeansFit]:
    """Fit one model per k on a materialized point table. A model has fewer centres if there are fewer than k points."""
    if min(k_values) < 1:
        raise ValueError("The number of clusters must be at least 1")
    micro = MicroClusters.of(points, seed, at_least=max(k_values))
    if not len(micro.pivots):
        return [
            KMeansFit(micro.pivots, micro.sizes, micro.means, micro.sizes, 0.0)
            for _ in k_values
        ]
    initial_centres = [
        _choose_initial_centres(micro, k, np.random.default_rng([seed, k]))
        for k in k_values
    ]
    return refine_centres(
        points,
        initial_centres,
        CONVERGENCE_TOLERANCE,
        lambda fit: _reseed_empty_clusters(fit, micro.pivots),
    )


def kmeans_labels(points: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Return ``(id, cluster)``, with clusters numbered in order of their minimum member id."""
    (fit,) = fit_kmeans(points, [k], seed)
    return (
        Centres.numbered(fit.centres)
        .renumbered(points)
        .assign(points)
        .select("id", "cluster")
    )


def kmeans_assignments(
    points: DataFrame, k: int, seed: int = SEED
) -> tuple[DataFrame, Centres]:
    """Return ``kmeans_labels`` with each point's ``distance`` to its cluster mean, along with the means."""
    (fit,) = fit_kmeans(points, [k], seed)
    centres = Centres.numbered(fit.centres).renumbered(points)
    means = Centres(centres.labels, fit.means())
    sq_dist_sql = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in range(fit.centres.shape[1])
    )
    assigned = centres.assign(points, "label").join(
        F.broadcast(means.to_table(points.sparkSession)), "label"
    )
    return (
        assigned.selectExpr(
            "id", "label as cluster", f"sqrt({sq_dist_sql or 0}) as distance"
        ),
        means,
    )


def centroid_table(
    df: DataFrame,
    k: int,
    exclude: Sequence[str] = (),
    key: str = CUSTOMER_ID,
    seed: int = SEED,
) -> DataFrame:
    """Return each cluster's ``size``, its centre in the feature columns, and its means of excluded numeric columns."""
    features = numeric_columns(df, [key, *exclude])
    excluded_cols = exclude_columns(numeric_columns(df, [key]), *features)
    points = feature_points(df, exclude, key, keep=excluded_cols)
    (fit,) = fit_kmeans(points, [k], seed)
    centres = Centres.numbered(fit.centres).renumbered(points)
    coordinates = [f"centre[{i}] as {quoted(name)}" for i, name in enumerate(features)]
    return (
        centres.assign(points, "label")
        .groupBy("label")
        .agg(
            F.count("*").alias("size"),
            *[F.avg(quoted(name)).alias(name) for name in excluded_cols],
        )
        .join(F.broadcast(centres.to_table(df.sparkSession)), "label")
        .selectExpr(
            "label as cluster", "size", *coordinates, *map(quoted, excluded_cols)
        )
    )


def build_elbow_table(
    spark: SparkSession, k_values: Sequence[int], fits: Sequence[KMeansFit]
) -> DataFrame:
    """Convert ``fit_kmeans`` results to ``(k, inertia, centres)`` rows for an elbow plot."""
    rows = [(k, fit.inertia, fit.centres.tolist()) for k, fit in zip(k_values, fits)]
    return create_small_df(
        spark, rows, "k int, inertia double, centres array<array<double>>"
    )


def refine_centres(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    tolerance: float = 0.0,
    update_centres: Callable[[KMeansFit], np.ndarray] = KMeansFit.means,
    max_iterations: int = MAX_ITERATIONS,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm from each set of initial centres, alternating assignment and ``update_centres``."""
    points = points.select("point")
    fits = _run_assignment_pass(
        points, [(centres, None) for centres in initial_centres]
    )
    for _ in range(max_iterations - 1):
        unconverged = [
            i
            for i, fit in enumerate(fits)
            if (fit.newcomers > tolerance * fit.sizes).any()
        ]
        if not unconverged:
            break
        updated_fits = _run_assignment_pass(
            points, [(update_centres(fits[i]), fits[i].centres) for i in unconverged]
        )
        for i, fit in zip(unconverged, updated_fits):
            fits[i] = fit
    return fits


def _run_assignment_pass(
    points: DataFrame, models: Sequence[tuple[np.ndarray, np.ndarray | None]]
) -> list[KMeansFit]:
    """Assign all points under each model ``(centres, previous centres)`` in a single pass over the table."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        matrix = arrays.as_matrix(batch["point"])
        ones = np.ones(len(batch))
        per_model = []
        for centres, previous_centres in models:
            labels = arrays.nearest_centre(matrix, centres)
            reassigned = (
                ones
                if previous_centres is None
                else labels != arrays.nearest_centre(matrix, previous_centres)
            )
            sq_dists = np.square(matrix - centres[labels]).sum(axis=1)
            per_model.append(
                arrays.sum_by_label(
                    labels,
                    np.column_stack([ones, reassigned, sq_dists, matrix]),
                    len(centres),
                )
            )
        return np.vstack(per_model)

    end_offsets = np.cumsum([len(centres) for centres, _ in models])
    totals = sum_over_batches(
        points, aggregate_batch, (end_offsets[-1], models[0][0].shape[1] + 3)
    )
    return [
        KMeansFit(
            centres,
            sizes=part[:, 0],
            newcomers=part[:, 1],
            inertia=float(part[:, 2].sum()),
            sums=part[:, 3:],
        )
        for (centres, _), part in zip(models, np.split(totals, end_offsets[:-1]))
    ]


def _reseed_empty_clusters(fit: KMeansFit, pivots: np.ndarray) -> np.ndarray:
    """Return the cluster means, reseeding each empty cluster at the pivot farthest from its nearest centre."""
    centres = fit.means()
    for i in np.flatnonzero(fit.sizes == 0):
        centres[i] = pivots[
            arrays.distances(
                pivots, centres[arrays.nearest_centre(pivots, centres)]
            ).argmax()
        ]
    return centres


def _choose_initial_centres(
    micro: MicroClusters, k: int, rng: np.random.Generator
) -> np.ndarray:
    if len(micro.means) <= k:
        return micro.pivots
    return min(
        (_run_init_trial(micro, k, rng) for _ in range(INIT_TRIALS)),
        key=lambda trial: trial[0],
    )[1]


def _run_init_trial(
    micro: MicroClusters, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) and Lloyd's algorithm on the weighted micro-clusters."""
    means, sizes = micro.means, micro.sizes
    selected = []
    sq_dists = np.full(len(means), np.inf)
    weights = sizes
    for _ in range(k):
        candidates = rng.choice(len(means), size=4, p=weights / weights.sum())
        candidate_sq_dists = np.minimum(
            sq_dists, np.square(arrays.distances(means[candidates, None], means))
        )
        best = (candidate_sq_dists @ sizes).argmin()
        selected.append(candidates[best])
        sq_dists = candidate_sq_dists[best]
        weights = candidate_sq_dists[best] * sizes

    centres = means[selected]
    weighted = np.column_stack([sizes, means * sizes[:, None]])
    labels = arrays.nearest_centre(means, centres)
    for _ in range(INIT_TRIAL_ITERATIONS):
        totals = arrays.sum_by_label(labels, weighted, k)
        centres = np.where(
            totals[:, :1] > 0, totals[:, 1:] / np.maximum(totals[:, :1], 1), centres
        )
        labels, previous_labels = arrays.nearest_centre(means, centres), labels
        if (labels == previous_labels).all():
            break
    return float(np.square(arrays.distances(means, centres[labels])) @ sizes), centres

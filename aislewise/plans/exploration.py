"""Jobs that compute tables for exploratory charts. Most profile the raw inputs, including duplicates and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.sql import string_array_literal
from aislewise.operators import baskets, profiling
from aislewise.operators.features import with_demographics
from aislewise.operators.segments import aggregate_by_grid_cell
from aislewise.plans import views
from aislewise.plans.cleaning import repair_customers
from aislewise.schema import (
    CUSTOMER_ID,
    CUSTOMER_NUMERIC_COLUMNS,
    ROW_NO,
    numeric_columns,
    exclude_columns,
)
from aislewise.session import run_concurrently
from aislewise.sources.outputs import Outputs
from aislewise.sources.storage import snapshot
from aislewise.sources.tables import read_table

PREVIEW_ROWS = 5
# Low-cardinality columns, profiled with value counts rather than histograms.
DISCRETE_COLUMNS = (
    "kids_home",
    "teens_home",
    "number_complaints",
    "distinct_stores_visited",
    "typical_hour",
    "has_loyalty_card",
    "customer_lifetime",
)
CONTINUOUS_COLUMNS = exclude_columns(CUSTOMER_NUMERIC_COLUMNS, *DISCRETE_COLUMNS)


def explore_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report the shape, column types and missing values of both inputs, and write a preview of each."""
    outputs = Outputs(spark, output_dir, "explore_tables")
    customers = views.customer_rows(spark, data_dir)
    invoices = read_table(spark, data_dir, "customer_basket")
    overview = profiling.table_overview(customers.drop(ROW_NO), "customer_info").union(
        profiling.table_overview(invoices, "customer_basket")
    )
    return run_concurrently(
        spark,
        lambda: outputs.store("overview", overview),
        lambda: outputs.write(
            "customer_preview", customers.orderBy(ROW_NO).limit(PREVIEW_ROWS)
        ),
        lambda: outputs.write("basket_preview", invoices.limit(PREVIEW_ROWS)),
    )[0]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric customer column."""
    return profiling.describe(
        views.customer_rows(spark, data_dir), CUSTOMER_NUMERIC_COLUMNS
    )


def approx_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of each numeric customer column in one scan, to choose caps."""
    probabilities = {**profiling.QUARTILES, "p99": 0.99}
    return profiling.sketch_quantiles(
        views.customer_rows(spark, data_dir),
        CUSTOMER_NUMERIC_COLUMNS,
        probabilities,
        rank_error,
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and the outlier count for each continuous customer column."""
    return profiling.box_statistics(
        views.customer_rows(spark, data_dir), CONTINUOUS_COLUMNS
    ).drop("mean")


def histograms(spark: SparkSession, data_dir: str, *, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram for each continuous customer column."""
    return profiling.histogram(
        views.customer_rows(spark, data_dir), CONTINUOUS_COLUMNS, bins
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of the education level and of each discrete customer column by frequency."""
    customers = with_demographics(views.customer_rows(spark, data_dir))
    return profiling.frequencies(customers, ["education_level", *DISCRETE_COLUMNS])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric customer columns, using rows where both values are present."""
    return profiling.correlations(
        read_table(spark, data_dir, "customer_info", spread=True),
        CUSTOMER_NUMERIC_COLUMNS,
    )


def geo_density(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 64
) -> DataFrame:
    """Return the customer count and most common segment for each latitude/longitude grid cell."""
    labelled = views.customers(spark, data_dir).join(
        views.segments(spark, data_dir), CUSTOMER_ID, "left"
    )
    return aggregate_by_grid_cell(labelled, "segment", cells_per_degree)


def basket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baskets with invalid IDs, invalid item lists or unmatched customer, segment or product references."""
    return baskets.audit_baskets(
        views.basket_rows(spark, data_dir),
        views.customer_rows(spark, data_dir),
        views.segments(spark, data_dir),
        read_table(spark, data_dir, "product_mapping"),
    )


def profile_enriched_customers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, bins: int = 30
) -> DataFrame:
    """Profile the enriched and repaired customers, including age and basket counts, to choose caps and features.

    Writes the summary, box plots, histograms, frequencies and correlations, and returns them as one row per feature.
    Continuous features have whiskers and ``bin_counts``; discrete features have ``levels`` and ``level_counts``.
    Every feature has its ``correlations`` with all earlier features.
    """
    outputs = Outputs(spark, output_dir, "profile_enriched_customers")
    customers = snapshot(repair_customers(spark, data_dir))
    features = numeric_columns(customers)
    continuous_features = exclude_columns(features, *DISCRETE_COLUMNS)
    summary, box_plots, bin_counts, frequencies, correlations = run_concurrently(
        spark,
        lambda: outputs.store("summary", profiling.describe(customers, features)),
        lambda: outputs.store(
            "box_stats", profiling.box_statistics(customers, continuous_features)
        ),
        lambda: outputs.store(
            "histograms", profiling.histogram(customers, continuous_features, bins)
        ),
        lambda: outputs.store(
            "frequencies",
            profiling.frequencies(customers, ["education_level", *DISCRETE_COLUMNS]),
        ),
        lambda: outputs.store(
            "correlations", profiling.correlations(customers, features)
        ),
    )

    def collect_by_feature(df: DataFrame, alias: str, *fields: str) -> DataFrame:
        return df.groupBy("feature").agg(
            F.sort_array(F.collect_list(F.struct(*fields))).alias(alias)
        )

    position_expr = (
        f"array_position({string_array_literal(features)}, feature_b) as place"
    )
    indexed_correlations = correlations.selectExpr(
        "feature_a as feature", position_expr, "r"
    )
    for feature_stats in (
        box_plots.select("feature", "lower_whisker", "upper_whisker", "outliers"),
        collect_by_feature(bin_counts, "bins", "bin", "n"),
        collect_by_feature(frequencies, "counted", "number_value", "n"),
        collect_by_feature(indexed_correlations, "earlier", "place", "r"),
    ):
        summary = summary.join(feature_stats, "feature", "left")
    is_discrete = f"array_contains({string_array_literal(DISCRETE_COLUMNS)}, feature)"
    bin_counts_expr = f"transform(sequence(1, {bins}), bin -> coalesce(map_from_entries(bins)[bin], 0))"
    return summary.selectExpr(
        "* except (bins, counted, earlier)",
        f"if({is_discrete}, null, {bin_counts_expr}) as bin_counts",
        f"if({is_discrete}, coalesce(counted.number_value, array()), null) as levels",
        f"if({is_discrete}, coalesce(counted.n, array()), null) as level_counts",
        "coalesce(earlier.r, array()) as correlations",
    )

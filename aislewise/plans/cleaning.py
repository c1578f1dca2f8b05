"""Jobs for the individual steps that transform raw customer rows into clean, scaled features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import baskets, features, imputation, quality
from aislewise.operators.scaling import MinMaxScaler
from aislewise.plans import views
from aislewise.schema import (
    CUSTOMER_ID,
    CUSTOMER_NUMERIC_COLUMNS,
    ROW_NO,
    SPEND_COLUMNS,
    exclude_columns,
)
from aislewise.session import run_concurrently
from aislewise.sources.outputs import Outputs
from aislewise.sources.storage import materialize

# The loyalty card number is not imputed: it is an identifier, and null means the customer has no card.
IMPUTED_COLUMNS = exclude_columns(CUSTOMER_NUMERIC_COLUMNS, "loyalty_card_number")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a duplicate customer ID."""
    return quality.duplicate_summary(views.customer_rows(spark, data_dir))


def dedup_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by customer ID, keeping the earliest row unchanged."""
    return quality.deduplicate_by_key(views.customer_rows(spark, data_dir))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive education level, name, age, birth date and loyalty columns for each customer row."""
    personal_columns = [
        "education_level",
        "customer_name",
        "age",
        *features.BIRTH_DATE_COLUMNS,
    ]
    demographics = features.with_demographics(views.customer_rows(spark, data_dir))
    return demographics.select(
        ROW_NO, CUSTOMER_ID, *personal_columns, "has_loyalty_card", "customer_lifetime"
    )


def customer_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices and distinct products for each customer with a basket."""
    return baskets.basket_stats(views.basket_rows(spark, data_dir))


def enrich_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add demographics and basket counts to each customer row, and drop personally identifying columns."""
    return features.enrich(
        views.customer_rows(spark, data_dir),
        materialize(customer_basket_stats(spark, data_dir)),
    )


def inconsistency_rows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return one row per customer row and violated data-quality rule, and write the full violating rows."""
    violations = quality.find_inconsistencies(enrich_customers(spark, data_dir))
    stored = Outputs(spark, output_dir, "inconsistency_rows").store(
        "inconsistencies", violations
    )
    return stored.select(ROW_NO, "inconsistency", CUSTOMER_ID)


def inconsistency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data-quality rule before and after deduplication and repair."""
    enriched = enrich_customers(spark, data_dir)
    after_repair = quality.count_inconsistencies(
        quality.repair_invalid_values(quality.deduplicate_customers(enriched)),
        "after_repair",
    )
    return quality.count_inconsistencies(enriched).join(after_repair, "inconsistency")


def repair_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the enriched rows by customer and repair invalid values."""
    return quality.repair_invalid_values(
        quality.deduplicate_customers(enrich_customers(spark, data_dir))
    )


def threshold_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    caps: Mapping[str, float] = quality.CAPS,
) -> DataFrame:
    """Split customer rows by whether any value exceeds its cap for a household, and list the exceeded caps."""
    outputs = Outputs(spark, output_dir, "threshold_outliers")
    flagged = quality.with_cap_violations(
        features.with_loyalty(views.customer_rows(spark, data_dir)), caps
    )
    is_outlier = F.size("broken_caps") > 0
    run_concurrently(
        spark,
        lambda: outputs.write("kept", flagged.filter(~is_outlier).drop("broken_caps")),
        lambda: outputs.write("removed", flagged.filter(is_outlier)),
    )
    return flagged.select(
        ROW_NO, CUSTOMER_ID, is_outlier.alias("removed"), "broken_caps"
    )


def row_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of customer rows removed by each cleaning stage."""
    enriched = enrich_customers(spark, data_dir)
    repaired = quality.repair_invalid_values(quality.deduplicate_by_key(enriched))
    deduplicated = materialize(
        repaired.select(CUSTOMER_ID, quality.over_cap(repaired).alias("over_cap"))
    )
    with_id = deduplicated.filter(F.col(CUSTOMER_ID).isNotNull())
    stages = {
        "duplicates": deduplicated,
        "missing_id": with_id,
        "caps": with_id.filter("not over_cap"),
    }
    return quality.summarize_row_loss(enriched, stages)


def encode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature table: impute household and education values by rule, and encode categoricals."""
    return views.feature_table(repair_customers(spark, data_dir))


def drop_redundant_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = 0.9,
    also_drop: Sequence[str] = (),
) -> DataFrame:
    """Find features highly correlated with an earlier feature, and write the feature table without them."""
    feature_table = materialize(encode_customers(spark, data_dir))
    report = materialize(
        features.find_redundant_features(feature_table, features.FEATURES, threshold)
    )
    redundant = [row.feature for row in report.filter("dropped").collect()]
    reduced = features.drop_features(feature_table, [*redundant, *also_drop])
    Outputs(spark, output_dir, "drop_redundant_features").write("features", reduced)
    return report


def minmax_scale(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale each numeric customer column to [0, 1], and save the scaler."""
    customers = views.customers(spark, data_dir).selectExpr(
        CUSTOMER_ID, *CUSTOMER_NUMERIC_COLUMNS
    )
    customers = materialize(customers)
    scaler = MinMaxScaler.fit(customers, CUSTOMER_NUMERIC_COLUMNS)
    Outputs(spark, output_dir, "minmax_scale").write("scaler", scaler.to_table(spark))
    return scaler.scale(customers)


def minmax_unscale(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    columns: Sequence[str] = SPEND_COLUMNS,
) -> DataFrame:
    """Save the scaled customers, then unscale ``columns`` to four decimals using only the saved table and scaler."""
    outputs = Outputs(spark, output_dir, "minmax_unscale")
    scaled = outputs.store(
        "scaled", minmax_scale(spark, data_dir, output_dir=outputs.folder)
    )
    restored = MinMaxScaler.from_table(outputs.read("scaler")).unscale(scaled, columns)
    return restored.withColumns({name: F.round(name, 4) for name in columns})


def knn_impute(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    donors: int = 5,
) -> DataFrame:
    """Impute each missing value with the mean of the nearest neighbours that have one, and write the imputed table."""
    imputed_values = _impute(
        spark, data_dir, Outputs(spark, output_dir, "knn_impute"), donors, slack=0.0
    )
    return imputed_values.select(
        CUSTOMER_ID, "feature", F.array_size("donor_ids").alias("donors"), "value"
    )


def approx_knn_impute(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    donors: int = 5,
    slack: float = 1.5,
) -> DataFrame:
    """Like ``knn_impute``, but use a cheaper approximate nearest-neighbour search and include the donor IDs."""
    return _impute(
        spark, data_dir, Outputs(spark, output_dir, "approx_knn_impute"), donors, slack
    )


def _impute(
    spark: SparkSession, data_dir: str, outputs: Outputs, donors: int, slack: float
) -> DataFrame:
    customers = materialize(
        views.customers(spark, data_dir).selectExpr(CUSTOMER_ID, *IMPUTED_COLUMNS)
    )
    imputed_values = imputation.donor_values(
        customers, MinMaxScaler.fit(customers, IMPUTED_COLUMNS), k=donors, slack=slack
    )
    outputs.write(
        "completed", imputation.fill_gaps(customers, imputed_values, IMPUTED_COLUMNS)
    )
    return imputed_values

"""Shared views over the input tables, used by most jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import baskets
from aislewise.operators.features import (
    FEATURES,
    encode_categories,
    clean_spend_columns,
)
from aislewise.operators.imputation import fill_by_rules
from aislewise.operators.itemsets import BasketIndex
from aislewise.operators.quality import deduplicate_customers
from aislewise.operators.scaling import MinMaxScaler
from aislewise.operators.spatial.points import to_points
from aislewise.schema import CUSTOMER_ID, ROW_NO, SPEND_COLUMNS
from aislewise.sources.storage import materialize
from aislewise.sources.tables import read_table


def customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw customer records, including duplicates and missing values."""
    return read_table(spark, data_dir, "customer_info")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest row for each non-null customer ID, without cleaning its values."""
    return deduplicate_customers(customer_rows(spark, data_dir))


def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current customer segment labels."""
    return read_table(spark, data_dir, "customer_segments")


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the deduplicated customers to their segment labels."""
    return customers(spark, data_dir).join(segments(spark, data_dir), CUSTOMER_ID)


def basket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical invoices with their unparsed item lists."""
    return read_table(spark, data_dir, "customer_basket", spread=True)


def segment_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid baskets of labelled customers, with distinct ``items`` and the customer's ``segment``."""
    return baskets.build_labelled_item_sets(
        basket_rows(spark, data_dir), segments(spark, data_dir)
    )


def segment_index(spark: SparkSession, data_dir: str) -> BasketIndex:
    """Build an index of ``segment_baskets`` for per-segment mining."""
    return BasketIndex.build(segment_baskets(spark, data_dir), "segment")


def feature_table(cleaned_df: DataFrame) -> DataFrame:
    """Apply rule-based imputation to cleaned customer records and encode them as numeric features."""
    encoded_df = encode_categories(fill_by_rules(cleaned_df))
    return encoded_df.selectExpr(
        CUSTOMER_ID, *[f"double({name}) as {name}" for name in FEATURES]
    )


def scaled_spending(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, MinMaxScaler]:
    """Materialize and scale the ten spend columns; return them with unscaled ``keep`` columns, and the scaler."""
    raw_df = customer_rows(spark, data_dir).selectExpr(
        ROW_NO, CUSTOMER_ID, *SPEND_COLUMNS, *keep
    )
    spend_df = materialize(clean_spend_columns(deduplicate_customers(raw_df)))
    scaler = MinMaxScaler.fit(spend_df, SPEND_COLUMNS)
    return scaler.scale(spend_df), scaler


def spending_points_and_scaler(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, MinMaxScaler]:
    """Return ``scaled_spending`` as a point table, along with the fitted scaler."""
    scaled_df, scaler = scaled_spending(spark, data_dir)
    return to_points(scaled_df, SPEND_COLUMNS), scaler


def spending_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the point table from ``spending_points_and_scaler``."""
    return spending_points_and_scaler(spark, data_dir)[0]


def with_segment(
    points: DataFrame, spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join the segment labels to a DataFrame keyed by ``id``."""
    return points.join(
        segments(spark, data_dir).withColumnRenamed(CUSTOMER_ID, "id"), "id", how
    )

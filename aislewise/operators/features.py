"""Feature engineering: convert raw customer records to numeric features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.demographics import (
    age_in_years,
    bare_name,
    parse_birth_date,
    degree,
)
from aislewise.functions.sql import quoted, text
from aislewise.operators.joins import lookup_join
from aislewise.operators.profiling import correlations
from aislewise.operators.quality import nullify_non_finite
from aislewise.operators.ranking import first_per_group
from aislewise.schema import (
    CUSTOMER_ID,
    CUSTOMER_NUMERIC_COLUMNS,
    SPEND_COLUMNS,
    require_columns,
    exclude_columns,
)
from aislewise.sources.tables import create_small_df

# Reference date for age, and reference year for a card holder's customer lifetime.
AGE_DATE = date(2023, 6, 9)
LIFETIME_YEAR = 2025

# Numeric encodings for education level (years of schooling) and gender.
EDUCATION_YEARS = {
    "4th": 4,
    "6th": 6,
    "9th": 9,
    "Hs": 12,
    "Bsc": 15,
    "Msc": 17,
    "Phd": 20,
}
GENDER_CODES = {"male": 0, "female": 1}

PII_COLUMNS = (
    "customer_name",
    "customer_birthdate",
    "loyalty_card_number",
    "year_first_transaction",
)
BIRTH_DATE_COLUMNS = ("birth_month", "birth_day", "birth_year")
_DERIVED_NUMERIC_COLUMNS = (
    "age",
    *BIRTH_DATE_COLUMNS,
    "distinct_invoice_sum",
    "distinct_products_sum",
    "has_loyalty_card",
    "customer_lifetime",
)
FEATURES = (
    *exclude_columns(CUSTOMER_NUMERIC_COLUMNS, *PII_COLUMNS),
    *_DERIVED_NUMERIC_COLUMNS,
    "education_years",
    "gender",
)


def with_loyalty(customers: DataFrame, lifetime_year: int = LIFETIME_YEAR) -> DataFrame:
    """Add ``has_loyalty_card`` and, for card holders, the years since their first purchase."""
    has_card = F.col("loyalty_card_number").isNotNull()
    return nullify_non_finite(customers).withColumns(
        {
            "has_loyalty_card": has_card.cast("int"),
            "customer_lifetime": F.when(
                has_card, lifetime_year - F.col("year_first_transaction")
            ),
        }
    )


def with_demographics(
    customers: DataFrame, age_date: date = AGE_DATE, lifetime_year: int = LIFETIME_YEAR
) -> DataFrame:
    """Split the degree off the name, and add age, birth date parts and the loyalty features."""
    name = F.col("customer_name")
    birth_date = F.col("_born")
    return (
        with_loyalty(customers, lifetime_year)
        .withColumn("_born", parse_birth_date(F.col("customer_birthdate")))
        .withColumns(
            {
                "education_level": degree(name),
                "customer_name": bare_name(name),
                "age": age_in_years(age_date, birth_date),
                "birth_month": F.month(birth_date),
                "birth_day": F.dayofmonth(birth_date),
                "birth_year": F.year(birth_date),
            }
        )
        .drop("_born")
    )


def enrich(
    customers: DataFrame,
    basket_stats: DataFrame,
    age_date: date = AGE_DATE,
    lifetime_year: int = LIFETIME_YEAR,
) -> DataFrame:
    """Add demographics and basket counts to every customer row, and drop the PII columns."""
    joined = lookup_join(customers, basket_stats, CUSTOMER_ID, "left")
    columns = [
        *exclude_columns(customers.columns, *PII_COLUMNS),
        "education_level",
        *_DERIVED_NUMERIC_COLUMNS,
    ]
    return with_demographics(joined, age_date, lifetime_year).selectExpr(
        *map(quoted, columns)
    )


def encode_categories(customers: DataFrame) -> DataFrame:
    """Encode education level and gender as numbers. Values without an exact match become null."""
    return customers.withColumns(
        {
            "education_years": _encode_column("education_level", EDUCATION_YEARS),
            "gender": _encode_column("customer_gender", GENDER_CODES),
        }
    ).drop("education_level", "customer_gender")


def clean_spend_columns(customers: DataFrame) -> DataFrame:
    """Prepare spend columns for use as coordinates: take absolute values and fill null or non-finite values with 0."""
    return customers.withColumns(
        {
            name: F.expr(f"if(abs({name}) < double('inf'), abs({name}), 0)")
            for name in SPEND_COLUMNS
        }
    )


def find_redundant_features(
    df: DataFrame, features: Sequence[str], threshold: float = 0.9
) -> DataFrame:
    """Pair each feature with its most correlated earlier feature, and set ``dropped`` if ``abs(r) >= threshold``."""
    earlier_position = F.array_position(F.lit(list(features)), F.col("feature_b"))
    most_correlated = first_per_group(
        correlations(df, features).filter("r is not null"),
        ["feature_a"],
        [F.abs("r").desc(), earlier_position],
    ).selectExpr("feature_a as feature", "feature_b as closest_feature", "r")
    return (
        create_small_df(
            df.sparkSession, [(name,) for name in features], "feature string"
        )
        .join(most_correlated, "feature", "left")
        .withColumn("dropped", F.coalesce(F.abs("r") >= threshold, F.lit(False)))
    )


def drop_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop the given features. Unlike ``DataFrame.drop``, raise an error if a column is missing."""
    require_columns(df, features)
    return df.drop(*features)


def _encode_column(name: str, codes: Mapping[str, int]) -> Column:
    cases = " ".join(f"when {text(value)} then {code}" for value, code in codes.items())
    return F.expr(f"case {quoted(name)} {cases} end")

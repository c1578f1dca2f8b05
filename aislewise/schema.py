"""Column names and declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMER_ID = "customer_id"
ROW_NO = "row_no"

SPEND_PREFIX = "lifetime_spend_"
SPEND_CATEGORIES = (
    "groceries",
    "electronics",
    "vegetables",
    "nonalcohol_drinks",
    "alcohol_drinks",
    "meat",
    "fish",
    "hygiene",
    "videogames",
    "petfood",
)
SPEND_COLUMNS = tuple(SPEND_PREFIX + category for category in SPEND_CATEGORIES)
LOCATION_COLUMNS = ("latitude", "longitude")

CUSTOMER_STRING_COLUMNS = ("customer_name", "customer_gender", "customer_birthdate")
CUSTOMER_NUMERIC_COLUMNS = (
    "kids_home",
    "teens_home",
    "number_complaints",
    "distinct_stores_visited",
    *LOCATION_COLUMNS,
    "loyalty_card_number",
    *SPEND_COLUMNS,
    "lifetime_total_distinct_products",
    "year_first_transaction",
    "percentage_of_products_bought_promotion",
    "typical_hour",
)


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_CUSTOMER_TYPES = {
    CUSTOMER_ID: LongType(),
    **dict.fromkeys(CUSTOMER_STRING_COLUMNS, StringType()),
    **dict.fromkeys(CUSTOMER_NUMERIC_COLUMNS, DoubleType()),
}
_BASKET_TYPES = {
    "invoice_id": LongType(),
    "list_of_goods": StringType(),
    CUSTOMER_ID: LongType(),
}
_RAW_LINES_SCHEMA = _schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

CUSTOMER_SCHEMA = _schema(**_CUSTOMER_TYPES)
BASKET_SCHEMA = _schema(**_BASKET_TYPES)

TABLE_SCHEMAS = {
    "customer_info": _schema(row_no=LongType(), **_CUSTOMER_TYPES),
    "customer_basket": BASKET_SCHEMA,
    "product_mapping": _schema(product_name=StringType(), category=StringType()),
    "customer_segments": _schema(customer_id=LongType(), segment=IntegerType()),
    "customer_updates": _schema(
        update_id=LongType(), changed_at=TimestampType(), **_CUSTOMER_TYPES
    ),
    "basket_feed": _schema(
        **_BASKET_TYPES, issued_at=TimestampType(), received_at=TimestampType()
    ),
    "customer_csv": _RAW_LINES_SCHEMA,
    "basket_csv": _RAW_LINES_SCHEMA,
    "partner_csv": _RAW_LINES_SCHEMA,
}


def exclude_columns(columns: Iterable[str], *excluded: str) -> list[str]:
    """Return the column names that are not in ``excluded``, preserving order."""
    return [name for name in columns if name not in excluded]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names, omitting identifiers and those in ``exclude``."""
    numeric = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    measures = exclude_columns(numeric, CUSTOMER_ID, ROW_NO, *exclude)
    if not measures:
        raise ValueError("No numeric column is left after the exclusions")
    return measures


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of the columns is missing from the DataFrame."""
    missing = exclude_columns(columns, *df.columns)
    if missing:
        raise ValueError(f"Unknown columns: {', '.join(missing)}")


def check_schema(df: DataFrame, expected_schema: StructType, table_name: str) -> None:
    """Validate the schema, raising a ``ValueError`` that lists every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            f"Table {table_name} does not match its schema: {'; '.join(mismatches)}"
        )

"""Data quality checks and fixes for customer records: duplicates, invalid values and outliers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numbers import finite_or_null, precise_ratio
from aislewise.functions.sql import number, quoted, text
from aislewise.operators.ranking import first_per_group
from aislewise.schema import CUSTOMER_ID, ROW_NO, SPEND_PREFIX

ADULT_AGE = 18

# The highest plausible value of each column for a private household.
CAPS = {
    "kids_home": 8,
    "teens_home": 3,
    "number_complaints": 3,
    "distinct_stores_visited": 8,
    "lifetime_spend_groceries": 100000,
    "lifetime_spend_electronics": 17000,
    "lifetime_spend_vegetables": 2500,
    "lifetime_spend_nonalcohol_drinks": 1500,
    "lifetime_spend_alcohol_drinks": 2500,
    "lifetime_spend_meat": 2600,
    "lifetime_spend_fish": 3200,
    "lifetime_spend_hygiene": 2800,
    "lifetime_spend_videogames": 1600,
    "lifetime_spend_petfood": 900,
    "lifetime_total_distinct_products": 600,
    "customer_lifetime": 25,
}

_COUNT_COLUMNS = (
    "kids_home",
    "teens_home",
    "number_complaints",
    "distinct_stores_visited",
)
_PRODUCTS_COLUMN = "lifetime_total_distinct_products"
_PROMOTION_COLUMN = "percentage_of_products_bought_promotion"
_STARTED_AS_MINOR = f"age - customer_lifetime < {ADULT_AGE}"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so that comparisons do not treat missing data as a large value."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, data_type in df.dtypes
            if data_type in ("double", "float")
        }
    )


def duplicate_summary(df: DataFrame, key: str = CUSTOMER_ID) -> DataFrame:
    """Return one row counting rows, distinct keys, duplicate rows and duplicated keys. Null keys count as one key."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "coalesce(sum(n), 0) as row_count",
            "count(*) as id_groups",
            "coalesce(sum(n - 1), 0) as duplicate_rows",
            "count_if(n > 1) as repeated_ids",
        )
    )


def require_one_row_per_customer(labels: DataFrame, num_customers: int) -> None:
    """Raise an error unless ``labels`` has ``num_customers`` distinct customers with exactly one row each."""
    summary = duplicate_summary(labels).first()
    if not summary.row_count == summary.id_groups == num_customers:
        raise RuntimeError(
            f"{num_customers} customers got {summary.row_count} labels for {summary.id_groups} ids"
        )


def deduplicate_by_key(
    df: DataFrame, key: str = CUSTOMER_ID, order_by: str = ROW_NO
) -> DataFrame:
    """Keep the earliest row for each key, including the null key."""
    return first_per_group(df, [key], [order_by])


def deduplicate_customers(df: DataFrame) -> DataFrame:
    """Keep the earliest record for each non-null customer ID, and replace non-finite values with null."""
    return nullify_non_finite(
        deduplicate_by_key(df.filter(F.col(CUSTOMER_ID).isNotNull())).drop(ROW_NO)
    )


def consistency_rules(columns: Iterable[str]) -> dict[str, str]:
    """Return the rules for enriched customers, mapping each label to the SQL condition that detects a violation."""
    return {
        **{f"Negative {name}": f"{name} < 0" for name in _COUNT_COLUMNS},
        **{
            f"Negative value in {name}": f"{quoted(name)} < 0"
            for name in _spend_columns(columns)
        },
        f"Problem with {_PRODUCTS_COLUMN}": f"{_PRODUCTS_COLUMN} <= 0 or {_PRODUCTS_COLUMN} < distinct_products_sum",
        "Percentage of products bought promotion < 0 or > 1": f"{_PROMOTION_COLUMN} < 0 or {_PROMOTION_COLUMN} > 1",
        "customer_lifetime < 0": "customer_lifetime < 0",
        f"Age at first transaction < {ADULT_AGE}": _STARTED_AS_MINOR,
    }


def find_inconsistencies(enriched: DataFrame) -> DataFrame:
    """Return each row once per rule it violates, with the rule's label in ``inconsistency``."""
    return enriched.withColumn(
        "inconsistency",
        F.explode(_matching_labels(consistency_rules(enriched.columns))),
    )


def count_inconsistencies(
    enriched: DataFrame, count_column: str = "violations"
) -> DataFrame:
    """Count the rows that violate each rule, including rules with no violations."""
    rules = consistency_rules(enriched.columns)
    counts = ", ".join(
        f"{text(label)}, count_if({condition})" for label, condition in rules.items()
    )
    return enriched.selectExpr(f"map({counts}) as counts").select(
        F.explode("counts").alias("inconsistency", count_column)
    )


def repair_invalid_values(enriched: DataFrame) -> DataFrame:
    """Correct invalid values. Every correction is evaluated against the original row, and nulls stay null."""
    non_negative_columns = (
        "kids_home",
        "teens_home",
        "distinct_stores_visited",
        *_spend_columns(enriched.columns),
    )
    corrections = {
        **{name: f"abs({quoted(name)})" for name in non_negative_columns},
        "number_complaints": "if(number_complaints < 0, 0, number_complaints)",
        "customer_lifetime": f"if(customer_lifetime < 0 or {_STARTED_AS_MINOR}, 0, customer_lifetime)",
        _PROMOTION_COLUMN: f"case when {_PROMOTION_COLUMN} < 0 then 0 when {_PROMOTION_COLUMN} > 1 then 1 else {_PROMOTION_COLUMN} end",
        _PRODUCTS_COLUMN: f"""case when distinct_products_sum > {_PRODUCTS_COLUMN} then distinct_products_sum
                            when {_PRODUCTS_COLUMN} = 0 then 1
                            else abs({_PRODUCTS_COLUMN}) end""",
    }
    return enriched.withColumns(
        {name: F.expr(correction) for name, correction in corrections.items()}
    )


def with_cap_violations(df: DataFrame, caps: Mapping[str, float] = CAPS) -> DataFrame:
    """Add ``broken_caps``, the sorted names of the columns above their cap. Caps for missing columns are skipped."""
    return df.withColumn("broken_caps", _matching_labels(_cap_conditions(df, caps)))


def over_cap(df: DataFrame, caps: Mapping[str, float] = CAPS) -> Column:
    """Return a non-null boolean column that is true where a row exceeds any cap."""
    return F.expr(
        f"({' or '.join(['false', *_cap_conditions(df, caps).values()])}) is true"
    )


def summarize_row_loss(
    input_df: DataFrame, stages: Mapping[str, DataFrame]
) -> DataFrame:
    """Report row counts before and after each stage, and in ``total``, with the percentage removed."""
    tables = [input_df, *stages.values()]
    tagged = reduce(
        DataFrame.union,
        [table.select(F.lit(step).alias("step")) for step, table in enumerate(tables)],
    )
    spans = [(name, step, step + 1) for step, name in enumerate(stages)] + [
        ("total", 0, len(stages))
    ]
    entries = ", ".join(
        f"struct({text(name)} as stage, count_if(step = {first}) as rows_before, count_if(step = {last}) as rows_after)"
        for name, first, last in spans
    )
    removed_fraction = precise_ratio(
        F.expr("rows_before - rows_after"), F.col("rows_before")
    )
    report = tagged.selectExpr(f"array({entries}) as stages").selectExpr(
        "inline(stages)"
    )
    return report.withColumn(
        "removed_pct", (F.bround(removed_fraction, 4) * 100).cast("double")
    )


def _spend_columns(columns: Iterable[str]) -> Sequence[str]:
    return [name for name in columns if name.startswith(SPEND_PREFIX)]


def _cap_conditions(df: DataFrame, caps: Mapping[str, float]) -> dict[str, str]:
    return {
        name: f"{quoted(name)} > {number(caps[name])}"
        for name in sorted(caps)
        if name in df.columns
    }


def _matching_labels(conditions: Mapping[str, str]) -> Column:
    label_arrays = [
        f"if({condition}, array({text(label)}), array())"
        for label, condition in conditions.items()
    ]
    return F.expr(
        f"concat({', '.join([*label_arrays, 'cast(array() as array<string>)'])})"
    )

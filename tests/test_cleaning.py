"""Edge cases for the row-level customer cleaning rules. All names and dates are synthetic."""

import pytest

from aislewise.functions import demographics
from aislewise.operators import features, quality
from aislewise.operators.scaling import MinMaxScaler
from aislewise.sources.tables import create_small_df
from tests.support import evaluate_expression, collect_sorted_rows

VALID_CUSTOMER = {
    "kids_home": 1.0,
    "teens_home": 0.0,
    "number_complaints": 0.0,
    "distinct_stores_visited": 2.0,
    "lifetime_spend_fish": 5.0,
    "lifetime_total_distinct_products": 20.0,
    "distinct_products_sum": None,
    "percentage_of_products_bought_promotion": 1.0,
    "age": 30.0,
    "customer_lifetime": 12.0,
}


def make_customers_df(spark, overrides: list[dict]):
    rows = [
        (row_no, *(VALID_CUSTOMER | override).values())
        for row_no, override in enumerate(overrides)
    ]
    return create_small_df(
        spark,
        rows,
        ", ".join(["row_no int", *[f"{name} double" for name in VALID_CUSTOMER]]),
    )


def test_names_are_split_on_first_dot(spark):
    expected = {
        "Bsc. Ana Silva": ("Bsc", "Ana Silva"),
        " Rui Costa \n": (None, "Rui Costa"),
        "Phd. A. Lima": ("Phd", "A. Lima"),
        "Sam Lee Jr.": ("Sam Lee Jr", ""),
        ".": ("", ""),
        None: (None, None),
    }
    degrees = evaluate_expression(spark, demographics.degree, expected)
    names = evaluate_expression(spark, demographics.bare_name, expected)
    assert list(zip(degrees, names)) == list(expected.values())


def test_age_requires_valid_date_in_supported_format(spark):
    expected = {
        "2005-06-09": 17,
        "2003-06-09 23:59:59": 20,
        "2023-06-10": -1,
        "02/29/2000 12:00 AM": 23,
        **dict.fromkeys(
            [
                "2001-02-29",
                "1999-1-2",
                " 2000-01-01",
                "2000-01-01 24:00:00",
                "01/02/2000 13:00 PM",
                "",
            ]
        ),
    }
    ages = evaluate_expression(
        spark,
        lambda text: demographics.age_in_years(
            features.AGE_DATE, demographics.parse_birth_date(text)
        ),
        expected,
    )
    assert ages == list(expected.values())


def test_repairs_use_original_row_values(spark):
    total_col = "lifetime_total_distinct_products"
    sum_col = "distinct_products_sum"
    promotion_col = "percentage_of_products_bought_promotion"
    cases = [
        ({total_col: -50, sum_col: 10}, total_col, 10),
        ({total_col: -50}, total_col, 50),
        ({total_col: 0}, total_col, 1),
        ({total_col: None, sum_col: 9}, total_col, None),
        ({promotion_col: -0.1}, promotion_col, 0),
        ({promotion_col: 1.2}, promotion_col, 1),
        ({promotion_col: None}, promotion_col, None),
        ({"number_complaints": -2}, "number_complaints", 0),
        ({"lifetime_spend_fish": -2}, "lifetime_spend_fish", 2),
        ({"customer_lifetime": 13}, "customer_lifetime", 0),
        ({"customer_lifetime": 13, "age": None}, "customer_lifetime", 13),
    ]
    repaired = sorted(
        quality.repair_invalid_values(
            make_customers_df(spark, [override for override, _, _ in cases])
        ).collect()
    )
    for row_no, (override, column, expected) in enumerate(cases):
        assert repaired[row_no].asDict() == VALID_CUSTOMER | override | {
            column: expected,
            "row_no": row_no,
        }


def test_find_inconsistencies_returns_one_row_per_violation_and_ignores_nulls(spark):
    df = make_customers_df(
        spark, [{}, dict.fromkeys(VALID_CUSTOMER), {"kids_home": -1, "age": 29}]
    )
    violations_df = quality.find_inconsistencies(df).select("row_no", "inconsistency")
    assert collect_sorted_rows(violations_df) == [
        (2, "Age at first transaction < 18"),
        (2, "Negative kids_home"),
    ]


def test_caps_are_inclusive_and_skip_nulls_and_missing_columns(spark):
    df = create_small_df(
        spark, [(1, 8.0), (2, 9.0), (3, None)], "row_no int, kids_home double"
    )
    flagged_df = quality.with_cap_violations(df).select(
        "row_no", "broken_caps", quality.over_cap(df)
    )
    assert collect_sorted_rows(flagged_df) == [
        (1, [], False),
        (2, ["kids_home"], True),
        (3, [], False),
    ]


def test_row_loss_is_rounded_half_to_even(spark):
    stages = {"one": spark.range(799), "all": spark.range(0), "none": spark.range(0)}
    report_df = quality.summarize_row_loss(spark.range(800), stages).select(
        "stage", "removed_pct"
    )
    assert dict(report_df.collect()) == {
        "one": 0.12,
        "all": 100,
        "none": None,
        "total": 100,
    }


def test_scaler_preserves_nulls_zeroes_constants_and_inverts_after_reload(spark):
    rows = [(1, 2.0, 7.0), (2, 4.0, 7.0), (3, None, 7.0), (4, 10.0, 7.0)]
    df = create_small_df(spark, rows, "customer_id bigint, a double, b double")
    scaler = MinMaxScaler.fit(df, ["a", "b"])
    assert collect_sorted_rows(scaler.scale(df)) == [
        (1, 0, 0),
        (2, 0.25, 0),
        (3, None, 0),
        (4, 1, 0),
    ]
    assert (
        collect_sorted_rows(
            MinMaxScaler.from_table(scaler.to_table(spark)).unscale(scaler.scale(df))
        )
        == rows
    )
    with pytest.raises(ValueError, match="not fitted to: c"):
        scaler.unscale(df, ["a", "c"])


def test_drop_features_rejects_unknown_column(spark):
    with pytest.raises(ValueError, match="Unknown columns: birth_yaer"):
        features.drop_features(spark.range(1), ["birth_yaer"])

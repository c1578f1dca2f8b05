"""Data profiling: table shape, distributions, frequencies and correlations.

Null and non-finite values are excluded from every statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numbers import finite_or_null
from aislewise.functions.sql import (
    double_array_expr,
    integers,
    quoted,
    text,
    string_array_literal,
)
from aislewise.operators.joins import lookup_join
from aislewise.operators.quantiles import exact_quantiles
from aislewise.operators.ranking import with_index
from aislewise.sources.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# A box plot's fences lie this many interquartile ranges outside the box.
IQR_MULTIPLIER = 1.5


def table_overview(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its position, data type, null or NaN count, and the table's shape."""
    entries = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        is_missing = f"{quoted(name)} is null" + (
            f" or isnan({quoted(name)})" if data_type in ("double", "float") else ""
        )
        entries.append(
            f"""struct({text(table_name)} as table_name, {text(name)} as column_name, {position} as position,
                       {text(data_type)} as data_type, count(*) as row_count, {len(df.columns)} as column_count,
                       count_if({is_missing}) as missing)"""
        )
    return df.selectExpr(f"array({', '.join(entries)}) as columns").selectExpr(
        "inline(columns)"
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features into ``(*by, feature, value)`` rows, replacing non-finite values with null.

    ``feature`` is an index into ``features``, which is much cheaper to group by than a name; see ``with_names``.
    """
    unpivoted = df.selectExpr(
        *by, f"posexplode({double_array_expr(features)}) as (feature, value)"
    )
    return unpivoted.withColumn("value", finite_or_null("value"))


def with_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``feature`` index from ``unpivot_features`` with the feature name."""
    return df.withColumn(
        "feature", F.expr(f"{string_array_literal(features)}[feature]")
    )


def describe(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of each feature."""
    values = _unpivot_with_placeholders(df, features)
    moments = values.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    summary = moments.join(
        exact_quantiles(values, ["feature"], QUARTILES), "feature", "left"
    )
    return with_names(summary, features).select(
        "feature", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def sketch_quantiles(
    df: DataFrame,
    features: Sequence[str],
    probabilities: dict[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate the named quantiles of each feature in a single scan, accurate to ``rank_error * n`` ranks."""
    estimates = F.percentile_approx(
        "value", list(probabilities.values()), int(1 / rank_error)
    )
    summary = (
        _unpivot_with_placeholders(df, features)
        .groupBy("feature")
        .agg(F.count("value").alias("n"), estimates.alias("found"))
    )
    quantile_columns = [
        F.get("found", index).alias(name) for index, name in enumerate(probabilities)
    ]
    return with_names(summary, features).select("feature", "n", *quantile_columns)


def box_statistics(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute box plot statistics for each feature: mean, quartiles, whiskers and outlier count."""
    values = (
        unpivot_features(df, features, by)
        if by
        else _unpivot_with_placeholders(df, features)
    )
    keys = [*by, "feature"]
    quartiles = materialize(exact_quantiles(values, keys, QUARTILES))
    within_fences = f"value between q1 - {IQR_MULTIPLIER}D * (q3 - q1) and q3 + {IQR_MULTIPLIER}D * (q3 - q1)"
    summary = (
        lookup_join(values, quartiles, keys, "left")
        .groupBy(*keys)
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.expr(f"min(if({within_fences}, value, null)) as lower_whisker"),
            F.expr(f"max(if({within_fences}, value, null)) as upper_whisker"),
            F.expr(f"count_if(not ({within_fences})) as outliers"),
        )
    )
    return with_names(summary, features)


def histogram(df: DataFrame, features: Sequence[str], bins: int = 30) -> DataFrame:
    """Count values in equal-width bins, numbered from 1, between each feature's min and max. Empty bins are omitted."""
    values = unpivot_features(df, features).filter("value is not null")
    # Safe to broadcast: one row per feature, regardless of the input size.
    bounds = F.broadcast(
        values.groupBy("feature").agg(
            F.min("value").alias("low"), F.max("value").alias("high")
        )
    )
    bin_number = f"if(high = low, 1, least({bins}, 1 + int({bins} * (value - low) / (high - low))))"
    return (
        values.join(bounds, "feature")
        .groupBy(
            "feature",
            F.expr(bin_number).alias("bin"),
            "low",
            F.expr(f"(high - low) / {bins}").alias("bin_width"),
        )
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "feature",
            "bin",
            "low + (bin - 1) * bin_width as bin_start",
            "bin_width",
            "n",
        )
        .transform(with_names, features)
    )


def frequencies(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return value counts for each feature, ranked by descending frequency with ties broken by ascending value.

    Each value is stored in ``text_value`` or ``number_value``, depending on its column's type.
    """
    dtypes = dict(df.dtypes)
    stack_args = ", ".join(
        (
            f"{text(name)}, {quoted(name)}, double(null)"
            if dtypes[name] == "string"
            else f"{text(name)}, string(null), double({quoted(name)})"
        )
        for name in features
    )
    counts = (
        df.selectExpr(
            f"stack({len(features)}, {stack_args}) as (feature, text_value, number_value)"
        )
        .filter("text_value is not null or abs(number_value) < double('inf')")
        .groupBy("feature", "text_value", "number_value")
        .agg(F.count("*").alias("n"))
    )
    ranked = with_index(
        counts, "place", [F.desc("n"), "text_value", "number_value"], by=["feature"]
    )
    return ranked.selectExpr(
        "feature", "int(place + 1) as position", "text_value", "number_value", "n"
    )


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r between each feature and every earlier one, over the ``n`` pairwise-complete rows.

    r is null where either side is constant on those rows. The moments are accumulated during the scan, so only one
    row per column pair and task is shuffled.
    """
    if len(features) < 2:
        raise ValueError("Correlations need at least two features")
    indices_a, indices_b = zip(
        *[(a, b) for a in range(len(features)) for b in range(a)]
    )
    index_a_sql = f"{integers(indices_a)}[pair]"
    index_b_sql = f"{integers(indices_b)}[pair]"
    names = string_array_literal(features)
    moments = (
        df.selectExpr(f"{double_array_expr(features)} as cells")
        .selectExpr("cells", f"explode(sequence(0, {len(indices_a) - 1})) as pair")
        .selectExpr("pair", f"cells[{index_a_sql}] as a", f"cells[{index_b_sql}] as b")
        .selectExpr(
            "*", "abs(a) < double('inf') and abs(b) < double('inf') as complete"
        )
        .selectExpr("pair", "if(complete, a, null) as a", "if(complete, b, null) as b")
        .unionByName(
            df.sparkSession.range(0, len(indices_a), 1, 1).selectExpr(
                "int(id) as pair"
            ),
            allowMissingColumns=True,
        )
        .groupBy("pair")
        .agg(
            F.count("a").alias("n"),
            F.expr("min(a) < max(a) and min(b) < max(b) as varies"),
            F.expr("try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) as r"),
        )
    )
    return moments.selectExpr(
        f"{names}[{index_a_sql}] as feature_a",
        f"{names}[{index_b_sql}] as feature_b",
        "n",
        "if(varies, r, null) as r",
    )


def _unpivot_with_placeholders(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply ``unpivot_features`` and add one null per feature, so every feature is reported even for empty input."""
    null_row = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *[f"null as {quoted(name)}" for name in features]
    )
    return unpivot_features(df, features).union(unpivot_features(null_row, features))

"""Profiling, comparing and relabelling customer segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import number, quoted, string_array_literal
from aislewise.operators.joins import lookup_join
from aislewise.operators.profiling import unpivot_features, with_names
from aislewise.schema import CUSTOMER_ID, numeric_columns
from aislewise.sources.storage import materialize
from aislewise.sources.tables import collect_at_most

# Limit on the number of segments, since models store per-segment state such as a centroid or a column.
MAX_SEGMENTS = 10_000
OVERALL = "Database Average"


def relabel(df: DataFrame, mapping: Mapping[int, int], label: str) -> DataFrame:
    """Remap labels in a single pass, so swaps do not chain.

    Unmapped labels are unchanged, and mapping several labels to the same target merges their segments.
    """
    return df.replace(dict(mapping), subset=[label]) if mapping else df


def count_by_label(df: DataFrame, label: str) -> dict[int, int]:
    """Return the row count for each non-null label, in ascending label order."""
    return dict(
        sorted(
            collect_at_most(
                df.select(label).dropna().groupBy(label).count(),
                MAX_SEGMENTS,
                "segments",
            )
        )
    )


def sizes(labels: DataFrame, customers: DataFrame, label: str) -> DataFrame:
    """Count the ids in each segment (``listed``) and those that match a customer (``known``)."""
    customer_ids = customers.selectExpr(CUSTOMER_ID, "true as known").distinct()
    return (
        labels.join(customer_ids, CUSTOMER_ID, "left")
        .groupBy(label)
        .agg(F.count("*").alias("listed"), F.count("known").alias("known"))
    )


def with_share(
    counts: DataFrame, count_col: str, label: str, output_col: str
) -> DataFrame:
    """Add each row's share of its segment's ``count_col`` total. The input is scanned twice."""
    totals = counts.groupBy(label).agg(F.sum(count_col).alias("_total"))
    return (
        counts.join(totals, label)
        .withColumn(output_col, F.col(count_col) / F.col("_total"))
        .drop("_total")
    )


def means(labelled: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return the value count and mean per segment and feature, as ``(label, feature, n, mean)``."""
    per_feature = unpivot_features(labelled, features, by=[label]).groupBy(
        label, "feature"
    )
    return with_names(
        per_feature.agg(F.count("value").alias("n"), F.avg("value").alias("mean")),
        features,
    )


def pivot_means(segment_means: DataFrame, label: str) -> DataFrame:
    """Pivot the output of ``means`` to one row per feature and one column per segment, e.g. for a heat map."""
    labels = list(count_by_label(segment_means, label))
    wide = segment_means.groupBy("feature").pivot(label, labels).agg(F.first("mean"))
    return wide.toDF("feature", *[f"{label}_{value}" for value in labels])


def means_as_arrays(segment_means: DataFrame, label: str) -> DataFrame:
    """Aggregate the output of ``means`` to one row per feature, with parallel arrays of segments and means."""
    entries = F.sort_array(
        F.collect_list(F.struct(F.col(label).alias("label"), "mean"))
    )
    per_feature = segment_means.groupBy("feature").agg(entries.alias("entries"))
    return per_feature.selectExpr(
        "feature", "entries.label as segments", "entries.mean as means"
    )


def means_with_overall(
    labelled: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return feature means as ``(label, variable, n, value)``, per segment and for all rows (labelled ``OVERALL``)."""
    return (
        unpivot_features(labelled, features, by=[label])
        .groupBy(label, "feature")
        .agg(F.count("value").alias("n"), F.sum("value").alias("total"))
        .transform(with_names, features)
        .withColumn(
            label, F.explode(F.array(F.col(label).cast("string"), F.lit(OVERALL)))
        )
        .groupBy(label, F.col("feature").alias("variable"))
        .agg(
            F.sum("n").alias("n"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("value"),
        )
    )


def profile_series(
    labelled: DataFrame, label: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return per-segment means of the numeric columns, numbered from 1 in schema order, for a radar or line chart."""
    features = numeric_columns(labelled, exclude=[label, *exclude])
    position = f"int(array_position({string_array_literal(features)}, feature))"
    return means(labelled, features, label).selectExpr(
        quoted(label), f"{position} as position", "feature as variable", "mean as value"
    )


def total_spend(spend_columns: Sequence[str]) -> str:
    """Build a SQL expression that sums a customer's spend columns, treating nulls as 0."""
    return " + ".join(f"coalesce({quoted(name)}, 0D)" for name in spend_columns)


def spend_shares(
    labelled: DataFrame, spend_columns: Sequence[str], label: str
) -> DataFrame:
    """Return each segment's percentage of customers and of spend, and the ``ratio`` of spend to customer share."""
    totals = materialize(
        labelled.groupBy(label).agg(
            F.count("*").alias("individuals"),
            F.expr(f"sum({total_spend(spend_columns)}) as total_spend"),
        )
    )
    customer_count, overall_spend = totals.selectExpr(
        "sum(individuals)", "sum(total_spend)"
    ).first()
    return totals.selectExpr(
        "*",
        f"100 * individuals / {number(customer_count)} as individuals_pct",
        f"try_divide(100 * total_spend, {number(overall_spend)}) as spend_pct",
    ).selectExpr("*", "spend_pct / individuals_pct as ratio")


def aggregate_by_grid_cell(
    customers: DataFrame, label: str, cells_per_degree: int = 64
) -> DataFrame:
    """Return the customer count, mean coordinates and most frequent label (lowest on ties) for each map grid cell."""
    per_label = (
        customers.filter(
            "latitude between -90 and 90 and longitude between -180 and 180"
        )
        .groupBy(
            F.expr(f"int(floor(latitude * {cells_per_degree})) as lat_cell"),
            F.expr(f"int(floor(longitude * {cells_per_degree})) as lon_cell"),
            F.col(label).alias("label"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("latitude").alias("latitude"),
            F.sum("longitude").alias("longitude"),
        )
    )
    return per_label.groupBy("lat_cell", "lon_cell").agg(
        F.sum("n").alias("customers"),
        F.expr("sum(latitude) / sum(n) as mean_latitude"),
        F.expr("sum(longitude) / sum(n) as mean_longitude"),
        F.expr("min(if(label is null, null, struct(-n as fewer, label))).label").alias(
            f"top_{label}"
        ),
    )


def compare_labellings(labelled: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Return the contingency table of two labellings, with each new label's best match and the adjusted Rand index."""
    contingency = materialize(
        labelled.groupBy(old_col, new_col).agg(F.count("*").alias("customers"))
    )
    per_old = contingency.groupBy(old_col).agg(F.sum("customers").alias("size"))
    per_new = contingency.groupBy(new_col).agg(
        F.sum("customers").alias("size"),
        F.min_by(old_col, F.struct(-F.col("customers"), old_col)).alias("best"),
    )
    ari = _adjusted_rand_index(
        contingency.select("customers"), per_old.select("size"), per_new.select("size")
    )
    return lookup_join(
        lookup_join(contingency, per_old, old_col), per_new.drop("size"), new_col
    ).select(
        old_col,
        new_col,
        "customers",
        F.expr("customers / size").alias(f"{old_col}_share"),
        (F.col(old_col) == F.col("best")).alias("best_match"),
        F.lit(ari).alias("adjusted_rand"),
    )


def _adjusted_rand_index(
    cells: DataFrame, row_totals: DataFrame, column_totals: DataFrame
) -> float:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) exactly, from contingency counts and marginals."""
    tagged = [
        df.toDF("n").withColumn("kind", F.lit(kind))
        for kind, df in enumerate((cells, row_totals, column_totals))
    ]
    pair_count = "cast(n as decimal(18,0)) * cast(n - 1 as decimal(18,0))"
    sums = [f"sum({pair_count}) filter (where kind = {kind})" for kind in range(3)]
    totals = (
        tagged[0]
        .union(tagged[1])
        .union(tagged[2])
        .selectExpr("sum(n) filter (where kind = 0)", *sums)
        .first()
    )
    count, cell_pairs, row_pairs, column_pairs = (int(value or 0) for value in totals)
    expected_pairs = Fraction(row_pairs * column_pairs, max(count * (count - 1), 1))
    denominator = Fraction(row_pairs + column_pairs, 2) - expected_pairs
    return float((cell_pairs - expected_pairs) / denominator) if denominator else 1.0

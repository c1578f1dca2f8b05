"""Top-N selection and row numbering without shuffling a whole group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.sql import integers, quoted
from aislewise.operators.joins import lookup_join
from aislewise.sources.storage import materialize


def top_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1.

    Spark applies the window group limit in each input partition, so a skewed group is pruned before the shuffle.
    """
    ranked = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_column) <= top_n)


def first_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group with all its columns. Null keys form their own group."""
    return top_per_group(df, by, order_by, 1, "_position").drop("_position")


def with_index(
    df: DataFrame,
    index_column: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row index within each group, for groups of any size.

    Rows are range-partitioned, then sorted and numbered within each partition, so the offsets need only one count per
    partition. Each group's minimum index is then subtracted from its rows. Group keys must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start = 0
    for partition_id, num_rows, first_row_id in partition_stats:
        offsets[partition_id], start = start - first_row_id, start + num_rows
    indexed = partitioned.withColumn(
        index_column, F.expr(f"_serial + {integers(offsets, 'bigint')}[_range]")
    )
    if by:
        group_offsets = indexed.groupBy(*by).agg(F.min(index_column).alias("_first"))
        indexed = lookup_join(indexed, group_offsets, by).withColumn(
            index_column, F.col(index_column) - F.col("_first")
        )
    return indexed.select(*map(quoted, df.columns), index_column)

"""Broadcast and salted joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from aislewise.functions.sql import quoted
from aislewise.sources.storage import materialize, materialize_with_metric

MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32
TASKS_PER_CORE = 3
# A key is hot once it has a quarter of an average task's rows. This floor on the threshold bounds the hot key count.
MIN_HOT_KEY_FRACTION = 0.0001


@dataclass(frozen=True)
class Lookup:
    """A table with few rows per key, whose size is estimated once for repeated joins to large, possibly skewed tables.

    It is broadcast if its size is at most ``MAX_BROADCAST_BYTES``; otherwise joins shuffle and salt the hot keys.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> Lookup:
        """Create a lookup. Estimating its size takes an extra scan, so it should be materialized or cheap to compute."""
        return cls(table, fits_broadcast(table))

    @classmethod
    def stored(
        cls,
        table: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    ) -> Lookup:
        """Materialize a table and estimate its size in the same pass."""
        table, size_bytes = materialize_with_metric(
            table, _estimate_size_bytes(table), materialize_fn
        )
        return cls(table, size_bytes <= MAX_BROADCAST_BYTES)

    def join(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return facts.join(F.broadcast(self.table), join_keys, how)
        return salted_join(facts, self.table, join_keys, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a single-use ``Lookup``."""
    return Lookup.of(lookup).join(facts, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that spreads each hot key's fact rows across all partitions and replicates its lookup rows.

    The salt is the fact row's input partition ID. Unlike a random number it is stable across task retries, and unlike
    a row hash it also separates exact duplicates.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join cannot be salted")
    # Equal keys of different types hash differently, so cast both sides to a common type before hashing.
    common_dtypes = (
        facts.select(*map(quoted, join_keys))
        .union(lookup.select(*map(quoted, join_keys)))
        .dtypes
    )
    key_hash = f"xxhash64({', '.join(f'cast({quoted(name)} as {data_type})' for name, data_type in common_dtypes)})"
    num_partitions = shuffle_partition_count(facts)
    is_hot = is_frequent(
        facts, key_hash, max(1 / (4 * num_partitions), MIN_HOT_KEY_FRACTION)
    )
    hash_partition = F.expr(f"int(pmod({key_hash}, {num_partitions}))")
    salted_facts = facts.withColumn(
        "_task",
        F.when(is_hot, F.spark_partition_id() % num_partitions).otherwise(
            hash_partition
        ),
    )
    target_partitions = F.when(
        is_hot, F.sequence(F.lit(0), F.lit(num_partitions - 1))
    ).otherwise(F.array(hash_partition))
    replicated_lookup = lookup.withColumn(
        "_task", F.explode(target_partitions)
    ).repartitionById(num_partitions, "_task")
    return (
        salted_facts.repartitionById(num_partitions, "_task")
        .join(replicated_lookup.hint("merge"), [*join_keys, "_task"], how)
        .drop("_task")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, measured by their actual values, take at most ``MAX_BROADCAST_BYTES``."""
    return df.select(_estimate_size_bytes(df)).first()[0] <= MAX_BROADCAST_BYTES


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the partition count for a shuffle that adaptive query execution does not resize."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        TASKS_PER_CORE * cores,
    )


def is_frequent(df: DataFrame, key_hash: str, min_fraction: float) -> Column:
    """Flag keys with at least ``min_fraction`` of the rows. Uses a fixed-size sketch, so false positives are possible."""
    frequent_hashes = (
        df.selectExpr(f"{key_hash} as hash")
        .freqItems(["hash"], min_fraction)
        .first()[0]
    )
    return F.expr(
        f"{key_hash} in ({', '.join(f'{value}L' for value in frequent_hashes)})"
        if frequent_hashes
        else "false"
    )


def _estimate_size_bytes(df: DataFrame) -> Column:
    row_bytes = " + ".join([f"{ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, df.schema)])
    return F.expr(f"coalesce(sum({row_bytes}), 0)")


def _field_size_sql(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType.simpleString()
    if data_type == "array<double>":
        return f"16 + 8 * coalesce(array_size({name}), 0)"
    if data_type.startswith(("string", "binary", "array", "map", "struct")):
        return f"16 + 2 * coalesce(octet_length(string({name})), 0)"
    return "8"

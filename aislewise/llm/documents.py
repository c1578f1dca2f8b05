"""Helpers for reading document table columns and joining results back to their rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_OVERHEAD_BYTES = 32


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Hash the id and text into a 64-bit join key. The text distinguishes rows with null or duplicate ids."""
    return F.xxhash64(document_id(), document_text()).alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``(row_key, row)``, nesting the input columns in a struct to avoid name collisions in joins."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def corpus_bytes(docs: DataFrame) -> int:
    """Compute the total text size in bytes, including per-row overhead, in a single scan."""
    return (
        docs.select(
            F.sum(F.octet_length(document_text()).cast("bigint") + ROW_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Return the cumulative sums of an array, built in blocks of about sqrt(n) because each append makes a copy."""

    def append_sum(acc: Column, x: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + x)

    def cumulative_sum(initial: Column, block: Column) -> Column:
        return F.slice(
            F.aggregate(block, F.array(initial), append_sum), 2, F.size(block)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        def accumulate_from_totals(totals: Column) -> Column:
            return F.transform(
                blocks,
                lambda block, i: cumulative_sum(
                    F.zeroifnull(F.get(totals, i - 1)), block
                ),
            )

        return F.flatten(
            let(
                cumulative_sum(
                    F.lit(0), F.transform(blocks, lambda block: array_sum(block))
                ),
                accumulate_from_totals,
            )
        )

    def split_into_blocks(array: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(array))).cast("int")
        return F.transform(
            F.sequence(F.lit(1), F.size(array), block_size),
            lambda start: F.slice(array, start, block_size),
        )

    return let(let(values, split_into_blocks), accumulate_blocks)

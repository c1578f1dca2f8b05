"""Input table readers and conversions between small DataFrames and Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.schema import TABLE_SCHEMAS, check_schema
from aislewise.sources.storage import SharedPath

# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, validate its schema and select the declared columns.

    Use ``spread`` when rows are expensive to process: a table too small to give every core an input split is
    repartitioned across all cores. Larger tables are never repartitioned.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    check_schema(df, TABLE_SCHEMAS[name], name)
    df = df.selectExpr(*TABLE_SCHEMAS[name].names)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        spread
        and len(df.inputFiles()) < num_cores
        and SharedPath(spark, path).size() < num_cores * MIN_SPLIT_BYTES
    ):
        return df.repartition(num_cores)
    return df


def fingerprint_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a hash that changes when the table's files are added, removed or rewritten. Reads only file metadata."""
    files = spark.read.format("binaryFile").load(
        f"{data_dir}/{name}.parquet", recursiveFileLookup=True
    )
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )


def fingerprint_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, str]:
    return {name: fingerprint_table(spark, data_dir, name) for name in names}


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as the parameters of a fitted model."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as one row per segment. Raise ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows

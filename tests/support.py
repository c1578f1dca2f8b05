"""Helpers for building inputs and comparing results."""

import math
import tracemalloc
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.plans import views_sql
from aislewise.schema import TABLE_SCHEMAS
from aislewise.sources.storage import materialize
from aislewise.sources.tables import create_small_df
from tests import brute_force


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"create view {name} as from '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def write_input_tables(directory: Path, **tables: list[tuple | dict]) -> str:
    """Write Parquet input tables from complete row tuples, or from dicts whose missing columns default to null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLE_SCHEMAS[name])
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def sql_to_pandas(data_dir: str, query: str) -> pd.DataFrame:
    """Return the ``run_sql`` result as a pandas DataFrame indexed and sorted by ``customer_id``."""
    return run_sql(data_dir, query).to_pandas().set_index("customer_id").sort_index()


def to_indexed_pandas(df, key: str | list[str] = "customer_id") -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by ``key``."""
    return df.toArrow().to_pandas().set_index(key).sort_index()


def read_csv_parts(directory: str | Path) -> pd.DataFrame:
    """Read exported CSV part files as a non-Spark consumer would, indexed and sorted by ``customer_id``."""
    parts = [pd.read_csv(part) for part in sorted(Path(directory).glob("*.csv"))]
    return (
        pd.concat([part for part in parts if len(part)])
        .set_index("customer_id")
        .sort_index()
    )


@cache
def spending_matrix(data_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the customer IDs in ascending order and the matrix of their spending vectors."""
    points = sql_to_pandas(data_dir, views_sql.SPENDING_POINTS)
    return points.index.to_numpy(), np.stack(points["point"].to_numpy())


def make_edge_case_points(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    """Generate loose and very tight clusters with one extreme outlier and about a third of the points identical."""
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(4, size=count)
    cluster_std = np.array([0.1, 0.05, 0.03, 1e-6])[cluster_ids, None]
    points = rng.random((4, dimensions))[cluster_ids] + cluster_std * rng.normal(
        size=(count, dimensions)
    )
    points[rng.random(count) < 1 / 3] = 0.5
    points[count // 2] = 1e6
    return points


def make_point_table(spark, matrix, ids=None):
    """Build a materialized DataFrame of points with multiple partitions."""
    matrix = np.asarray(matrix, dtype=float).reshape(len(matrix), -1)
    rows = zip(range(len(matrix)) if ids is None else map(int, ids), matrix.tolist())
    return materialize(
        create_small_df(spark, rows, "id bigint, point array<double>").repartition(3)
    )


def evaluate_expression(spark, expression, values, data_type: str = "string") -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    df = create_small_df(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", expression(df["value"])).collect())
    ]


def measure_peak_memory(func) -> tuple:
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def collect_sorted_rows(df) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    assert actual.column_names == expected.column_names
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected) -> None:
    actual_rows, expected_rows = (
        sorted(rows, key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not _values_match(left, right)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as\n{mismatches[0][0]}\ninstead of\n{mismatches[0][1]}"


def assert_nested_cuts(cuts: pd.DataFrame, linkage: list[tuple], heights) -> None:
    """Assert that ``cuts``, indexed by level and ID, matches each height's linkage cut, including sizes and parents."""
    parents = np.full(len(linkage) + 1, np.nan)
    assert len(cuts) == len(heights) * len(parents)
    for level, height in enumerate(heights):
        labels = brute_force.cut(
            linkage, len(parents) - sum(merge[2] < height for merge in linkage)
        )
        expected = np.column_stack(
            [np.full(len(labels), height), labels, np.bincount(labels)[labels], parents]
        )
        np.testing.assert_array_equal(cuts.loc[level], expected)
        parents = labels


def _row_sort_key(row: tuple) -> tuple[str, str]:
    row = [value.timestamp() if isinstance(value, datetime) else value for value in row]
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), repr(
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    )


def _values_match(one, other) -> bool:
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other

"""Helpers for building expressions, mainly those written as SQL strings because they span many columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Format a value as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Format strings as a SQL array literal."""
    return f"array({', '.join(map(text, values))})"


def double_array_expr(col_names: Iterable[str]) -> str:
    """Build a SQL expression that combines numeric columns into an array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in col_names)})"


def number(value: float | None) -> str:
    """Format a value as a full-precision SQL double literal."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def integers(values: Iterable[int], data_type: str = "int") -> str:
    """Build a constant integer array, encoded as a single JSON string so that long arrays parse quickly."""
    return f"from_json('{[int(value) for value in values]}', 'array<{data_type}>')"


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that, unlike a projection, it is not re-evaluated for each filter on it."""
    return F.explode(F.array(value))

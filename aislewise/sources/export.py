"""Exports for use outside Spark, written to round-trip without data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.functions.goods import format_goods
from aislewise.functions.sql import quoted
from aislewise.sources.storage import publish

FORMATS = ("csv", "parquet")

_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_table(
    df: DataFrame, directory: str, name: str, file_format: str = "csv"
) -> str:
    """Write part files to ``<directory>/<name>.<format>``, replacing any previous export, and return the path.

    In CSV, null, NaN and empty strings are all written as empty fields, and string arrays as list literals.
    """
    path = _export_path(directory, name, file_format)
    if file_format == "csv":
        conversions = {
            column: _csv_value(column, data_type) for column, data_type in df.dtypes
        }
        csv_df = df.withColumns(
            {column: expr for column, expr in conversions.items() if expr is not None}
        )
        publish(
            df.sparkSession,
            path,
            csv_df.write.options(**_CSV_DIALECT, emptyValue="").csv,
        )
    else:
        publish(df.sparkSession, path, df.write.parquet)
    return path


def read_export(
    spark: SparkSession,
    directory: str,
    name: str,
    schema: StructType | str,
    file_format: str = "csv",
) -> DataFrame:
    """Read an export with an explicit schema. The read fails if a CSV header or value does not match it."""
    path = _export_path(directory, name, file_format)
    reader = spark.read.schema(schema)
    if file_format == "csv":
        return reader.options(
            **_CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
        ).csv(path)
    return reader.parquet(path)


def _export_path(directory: str, name: str, file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )
    if not name or "/" in name:
        raise ValueError(
            f"The name of an export must be a plain file name, not {name!r}"
        )
    return f"{directory}/{name}.{file_format}"


def _csv_value(column: str, data_type: str) -> Column | None:
    if data_type in ("double", "float"):
        return F.expr(f"if(isnan({quoted(column)}), null, {quoted(column)})")
    if data_type == "array<string>":
        return format_goods(F.col(quoted(column)))
    if data_type.startswith(("array", "map", "struct")):
        return F.to_json(quoted(column))
    return None

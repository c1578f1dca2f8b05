"""Tests for CSV ingestion, exports and safe output replacement. Malformed lines are synthetic test data."""

from datetime import date

import pytest
from pyspark.sql.types import StructType
from aislewise.sources.export import export_table, read_export
from aislewise.sources.outputs import Outputs
from aislewise.sources.storage import publish
from aislewise.sources.tables import read_table, create_small_df
from aislewise.streaming.files import load_new_files
from tests.support import collect_sorted_rows


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("id bigint, name string, spend double")


def test_new_files_are_loaded_exactly_once(spark, schema, tmp_path):
    input_dir = tmp_path / "inbox"
    outputs = Outputs(spark, str(tmp_path / "out"), "test")
    input_dir.mkdir()
    for name, expected in (
        ("a.csv", ["a.csv"]),
        ("a.csv", ["a.csv"]),
        ("b.csv", ["a.csv", "b.csv"]),
    ):
        (input_dir / name).write_text("id,name,spend\n1,x,2\n")
        assert (
            sorted(
                row.file_name
                for row in load_new_files(
                    str(input_dir), schema, outputs
                ).rows.collect()
            )
            == expected
        )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    texts = [
        ' a,"b" ',
        "\\",
        '\\"',
        '"',
        "x\r\ny\r",
        "\n",
        "#1",
        "NA",
        "null",
        " ",
        "﻿漢🥬",
        "a\x00b",
        None,
    ]
    rows = [
        (text, 2**63 - 1 - i, 0.1 + 1e-17 * 3**i, date(2025, 9, 1))
        for i, text in enumerate(texts)
    ]
    df = create_small_df(
        spark, [*rows, (None,) * 4], "text string, id bigint, x double, day date"
    )
    export_table(df, str(tmp_path), "table", file_format)
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), "table", df.schema, file_format)
    ) == collect_sorted_rows(df)


def test_export_replaces_and_archives_previous_version(spark, tmp_path):
    export_table(spark.range(3), str(tmp_path), "ids")
    export_table(
        read_export(spark, str(tmp_path), "ids", "id bigint").filter("id = 1"),
        str(tmp_path),
        "ids",
    )
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), "ids", "id bigint")
    ) == [(1,)]
    (archived_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.csv(str(archived_path), header=True).count() == 3


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise OSError("disk full")

    publish(spark, str(tmp_path / "ids"), spark.range(3).write.parquet)
    with pytest.raises(OSError, match="disk full"):
        publish(spark, str(tmp_path / "ids"), write_then_fail)
    assert spark.read.parquet(str(tmp_path / "ids")).count() == 3


@pytest.mark.parametrize("name, file_format", [("ids", "xml"), ("../ids", "csv")])
def test_invalid_export_request_writes_no_files(spark, tmp_path, name, file_format):
    with pytest.raises(ValueError):
        export_table(spark.range(1), str(tmp_path / "out"), name, file_format)
    assert not list(tmp_path.iterdir())


def test_read_table_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    df = spark.range(1).selectExpr("string(id) as invoice_id", "id as customer_id")
    df.write.parquet(f"{tmp_path}/customer_basket.parquet")
    with pytest.raises(
        ValueError,
        match="invoice_id should be bigint but is string; list_of_goods .* is missing",
    ):
        read_table(spark, str(tmp_path), "customer_basket")

"""Jobs that ingest and export CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.joins import lookup_join
from aislewise.operators.ranking import first_per_group
from aislewise.plans import views
from aislewise.schema import BASKET_SCHEMA, CUSTOMER_SCHEMA, ROW_NO
from aislewise.session import CODEGEN_CONFIG, default_settings, run_concurrently
from aislewise.sources import csv_files
from aislewise.sources.export import export_table, read_export
from aislewise.sources.outputs import Outputs
from aislewise.sources.storage import materialize
from aislewise.sources.tables import read_table
from aislewise.streaming.files import load_new_files
from aislewise.streaming.inbox import Inbox, delivery_number

# Each delivery contains a manifest of its lines. The underscore prefix stops the loader from reading it as input.
_RECEIPT_PATH = "_receipt/lines"


def load_customer_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the branches' customer files into a typed table, quarantining invalid lines and listing rejected files.

    All lines are validated and written once. The typed table is the ``line_outcome=loaded`` partition of ``lines``.
    """
    outputs = Outputs(spark, output_dir, "load_customer_files")
    inbox_dir = outputs.path("inbox")
    store = partial(outputs.store, "lines", partition_by=["line_outcome"])
    csv_files.lay_out_files(read_table(spark, data_dir, "customer_csv"), inbox_dir)
    lines = csv_files.read_lines(spark.read, inbox_dir, csv_files.RECORD_END)
    with default_settings(spark, CODEGEN_CONFIG):
        load_result = csv_files.load_lines(lines, CUSTOMER_SCHEMA, store)
    return _write_rejects(load_result, outputs)


def load_basket_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = 2,
) -> DataFrame:
    """Incrementally load the branches' basket files, processing each exactly once.

    The loader restarts after each delivery, as a scheduled run would, and discovers new files automatically. A rerun
    with the same ``output_dir`` delivers only new files and lines appended to existing files since the last run.
    """
    outputs = Outputs(spark, output_dir, "load_basket_files")
    lines = read_table(spark, data_dir, "basket_csv")
    inbox = Inbox(spark, outputs.path("inbox"))
    join_keys = ["file_name", "line_id"]
    manifest_paths = [
        f"{landing_dir}/{_RECEIPT_PATH}" for landing_dir in inbox.landings()
    ]
    new_lines = (
        lines.join(spark.read.parquet(*manifest_paths), join_keys, "left_anti")
        if manifest_paths
        else lines
    )
    files = materialize(
        new_lines.groupBy("file_name").agg(F.min("line_id").alias("start"))
    )
    assigned_delivery = delivery_number(files, "start", deliveries)
    headers = first_per_group(lines, ["file_name"], ["line_id"])
    # Lines appended to a previously delivered file need that file's header to be included again.
    pending_lines = (
        new_lines.join(headers, join_keys, "left_anti").unionByName(headers)
        if manifest_paths
        else lines
    )

    def write_delivery(delivery_index: int, folder: str) -> None:
        delivery_lines = lookup_join(
            pending_lines,
            files.filter(assigned_delivery == delivery_index),
            "file_name",
            "left_semi",
        )
        csv_files.lay_out_files(delivery_lines, folder)
        delivery_lines.select(*join_keys).write.parquet(f"{folder}/{_RECEIPT_PATH}")

    for delivery_index in range(deliveries):
        if (
            not inbox.landings()
            or not files.filter(assigned_delivery == delivery_index).isEmpty()
        ):
            inbox.land(partial(write_delivery, delivery_index))
        load_result = load_new_files(
            inbox.folder, BASKET_SCHEMA, outputs, csv_files.RECORD_END
        )
    return load_result.rows


def scan_customer_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read the customer files with schema inference, for initial exploration.

    Each column's type is inferred from all its values, so any non-numeric value makes it a string column.
    """
    inbox_dir = Outputs(spark, output_dir, "scan_customer_files").path("inbox")
    csv_files.lay_out_files(read_table(spark, data_dir, "customer_csv"), inbox_dir)
    with default_settings(spark, CODEGEN_CONFIG):
        return csv_files.read_csv(spark, inbox_dir, csv_files.RECORD_END).rows


def load_partner_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    inference: csv_files.Inference = csv_files.Inference(
        nullable_integers=True, as_text=("postcode", "fax")
    ),
) -> DataFrame:
    """Load the partner shops' customer files into one table, allowing different schemas and multiline records.

    Columns are matched by name and their types inferred from all values. Invalid records are quarantined and
    rejected files are listed.
    """
    outputs = Outputs(spark, output_dir, "load_partner_files")
    store = partial(outputs.store, "records", partition_by=["line_outcome"])
    with default_settings(spark, CODEGEN_CONFIG):
        load_result = csv_files.read_line_table(
            read_table(spark, data_dir, "partner_csv"), inference, store
        )
    return _write_rejects(load_result, outputs)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each customer file, to detect schema drift and invalid values before loading."""
    return csv_files.column_types(read_table(spark, data_dir, "customer_csv"))


def export_customers_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    name: str = "customers",
    file_format: str = "csv",
) -> DataFrame:
    """Export the customer table, overwriting any previous export, and return the data read back from it."""
    folder = Outputs(spark, output_dir, "export_customers_csv").folder
    export_table(
        views.customer_rows(spark, data_dir).drop(ROW_NO), folder, name, file_format
    )
    return read_export(spark, folder, name, CUSTOMER_SCHEMA, file_format)


def _write_rejects(load_result: csv_files.LoadedFiles, outputs: Outputs) -> DataFrame:
    run_concurrently(
        outputs.spark,
        lambda: outputs.write("quarantine", load_result.quarantined),
        lambda: outputs.write("refused_files", load_result.refused),
    )
    return load_result.rows

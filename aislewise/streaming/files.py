"""Incremental ingestion of CSV files as they arrive in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aislewise.session import run_concurrently
from aislewise.sources.csv_files import LoadedFiles, load_lines, read_lines
from aislewise.sources.outputs import Outputs
from aislewise.streaming.batch_table import BatchTable
from aislewise.streaming.feeds import max_batch_bytes, process_available


def load_new_files(
    input_dir: str, schema: StructType, outputs: Outputs, line_sep: str | None = None
) -> LoadedFiles:
    """Append files not yet loaded into this output directory, and return everything loaded so far."""
    spark = outputs.spark
    valid_rows = BatchTable(
        spark, outputs.path("rows"), f"file_name string, {schema.toDDL()}"
    )
    quarantine = BatchTable(
        spark,
        outputs.path("quarantine"),
        "file_name string, line_text string, reason string",
    )
    rejected_files = BatchTable(
        spark, outputs.path("refused_files"), "file_name string", DataFrame.distinct
    )

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        loaded = load_lines(lines, schema)
        run_concurrently(
            lines.sparkSession,
            lambda: valid_rows.add(batch_id, loaded.rows),
            lambda: quarantine.add(batch_id, loaded.quarantined),
            lambda: rejected_files.add(batch_id, loaded.refused),
        )

    stream = read_lines(
        spark.readStream.option("maxBytesPerTrigger", max_batch_bytes(spark)),
        input_dir,
        line_sep,
    )
    process_available(stream, outputs.path("_progress"), process_batch)
    return LoadedFiles(valid_rows.read(), quarantine.read(), rejected_files.read())

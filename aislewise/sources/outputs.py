"""Storage for a job's output tables and stage completion markers."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.functions.sql import quoted
from aislewise.sources.export import export_table, read_export
from aislewise.sources.storage import SharedPath, new_folder, publish

logger = logging.getLogger(__name__)


class Outputs:
    """Named tables and CSV exports under one directory. Writing to an existing name replaces its contents."""

    def __init__(self, spark: SparkSession, output_dir: str | None, job: str):
        """Use ``output_dir`` if given, otherwise a new directory on shared storage."""
        self.spark = spark
        self.folder = output_dir or new_folder(spark, job)
        logger.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def subfolder(self, name: str) -> Outputs:
        return Outputs(self.spark, self.path(name), name)

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        publish(self.spark, self.path(name), writer.parquet)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        self.write(name, df, partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .selectExpr(*map(quoted, df.columns))
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def export(self, name: str, df: DataFrame) -> None:
        export_table(df, self.folder, name)

    def read_export(self, name: str, schema: StructType | str) -> DataFrame:
        return read_export(self.spark, self.folder, name, schema)

    def stage(
        self, name: str, inputs: Mapping[str, Any], run_stage: Callable[[], Any]
    ) -> str:
        """Call ``run_stage`` unless the stage has already completed in this directory with the same ``inputs``.

        Returns the ID of the completed run. Downstream stages include this ID in their own inputs, so rerunning a
        stage invalidates everything that depends on it.
        """
        current_inputs = json.dumps(inputs, sort_keys=True, default=str)
        run_id, previous_inputs = self._finished(name)
        if previous_inputs == current_inputs:
            logger.info("Stage %s is already finished", name)
            return run_id
        self._marker(name).write_text("")
        run_stage()
        run_id = uuid.uuid4().hex
        self._marker(name).write_text(f"{run_id}\n{current_inputs}")
        return run_id

    def _finished(self, stage: str) -> tuple[str, str]:
        marker = self._marker(stage)
        run_id, _, inputs = (marker.read_text() if marker.exists() else "").partition(
            "\n"
        )
        return run_id, inputs

    def _marker(self, stage: str) -> SharedPath:
        return SharedPath(self.spark, self.path(f"_stages/{stage}"))

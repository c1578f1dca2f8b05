"""Replay a recorded feed, which may have grown since the last run, as exactly-once deliveries."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.functions.sql import number
from aislewise.sources.storage import SharedPath
from aislewise.streaming.feeds import max_batch_bytes


def delivery_number(df: DataFrame, arrival_col: str, num_deliveries: int) -> Column:
    """Return each row's zero-based delivery number by splitting ``arrival_col`` into equal-width buckets."""
    min_arrival, max_arrival = df.selectExpr(
        f"double(min({arrival_col}))", f"double(max({arrival_col}))"
    ).first()
    bucket = f"width_bucket(double({arrival_col}), {number(min_arrival)}, {number(max_arrival)}, {num_deliveries})"
    return F.expr(f"int(least(coalesce({bucket}, 1), {num_deliveries})) - 1")


class Inbox:
    """A landing zone of numbered, immutable directories, each published atomically.

    The inbox therefore also serves as the delivery log: existing deliveries keep their rows and order regardless of
    how later runs partition new data.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self.spark, self.folder = spark, directory

    def landings(self) -> list[str]:
        return self._numbered(self.folder, "landing-")

    def deliveries(self) -> list[str]:
        """Return the delivery directories written by ``receive``, oldest first."""
        return [
            delivery
            for landing in self.landings()
            for delivery in self._numbered(landing, "delivery=")
        ]

    def land(self, write_fn: Callable[[str], None]) -> None:
        """Stage the output of ``write_fn``, then publish it as the next landing directory."""
        staging_path = f"{self.folder}/_staged/{uuid.uuid4().hex}"
        write_fn(staging_path)
        SharedPath(self.spark, staging_path).move_to(
            f"{self.folder}/landing-{len(self.landings())}"
        )

    def receive(
        self, feed: DataFrame, key: str, arrival_col: str, num_deliveries: int
    ) -> None:
        """Write rows with an unseen ``key``, regardless of arrival time, in up to ``num_deliveries`` deliveries."""
        if existing_paths := self.deliveries():
            existing_df = self.spark.read.schema(feed.schema).parquet(*existing_paths)
            feed = feed.join(existing_df.select(key).distinct(), key, "left_anti")
            if feed.isEmpty():
                return
        deliveries_df = feed.withColumn(
            "delivery", delivery_number(feed, arrival_col, num_deliveries)
        )
        self.land(deliveries_df.write.partitionBy("delivery").parquet)

    def as_stream(self, schema: StructType, num_batches: int) -> DataFrame:
        """Stream all received data in roughly ``num_batches`` micro-batches, subject to the batch size limit."""
        # Whole files never fill a batch exactly, so leave half a batch of headroom.
        target_bytes = SharedPath(self.spark, self.folder).size() / (num_batches - 0.5)
        bytes_per_trigger = min(int(target_bytes) + 1, max_batch_bytes(self.spark))
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", bytes_per_trigger
        )
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def _numbered(self, directory: str, prefix: str) -> list[str]:
        names = [
            name
            for name in SharedPath(self.spark, directory).names()
            if name.startswith(prefix)
        ]
        return [
            f"{directory}/{name}"
            for name in sorted(names, key=lambda name: int(name.removeprefix(prefix)))
        ]

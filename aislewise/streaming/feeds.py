"""Helpers for reading, deduplicating and running streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aislewise.session import default_settings, is_local

# Deduplication keeps every key in state, which would outgrow Spark's default on-heap state store.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Checkpoint a large initial state as RocksDB snapshots; otherwise every restart would replay the seeding changelog.
SEEDED_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}
BATCH_BYTES_PER_CORE = 128 << 20


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit per micro-batch. Batches are cached, so the limit scales with the cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], seed: DataFrame | None = None
) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. There is no watermark, so state is never evicted.

    Spark's streaming deduplication shuffles all rows, so duplicates are first dropped map-side; otherwise a hot key
    would send a large share of every batch to a single task. ``seed`` is an additional, already deduplicated stream.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].to_numpy())

    locally_deduped = stream.mapInArrow(deduplicate_batches, stream.schema)
    return (
        locally_deduped if seed is None else locally_deduped.unionByName(seed)
    ).dropDuplicates(keys)


def process_available(
    stream: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    summarise: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for every micro-batch available since the last run, then return.

    After a restart, the in-flight batch is replayed with the same rows and ID. Each batch is fully computed once before
    the handler runs, which streaming state requires regardless of what the handler reads. If the handler only needs an
    aggregate of all rows, ``summarise`` computes it first, so the raw rows are never cached.
    """

    def cache_and_process(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = summarise(batch_df)
        try:
            batch_df.persist().count()
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(cache_and_process)
    # Each shuffle partition has its own state store, and the default of 200 is far too many for one machine.
    local_config = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(
        spark, ROCKSDB_STATE_CONFIG | (local_config if is_local(spark) else {})
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""A Parquet table with exactly-once writes, keyed by batch ID."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aislewise.sources.storage import SharedPath, publish

_PARTIAL, _COMPLETE = "partial", "complete"


class BatchTable:
    """A table with one directory per batch, where a batch becomes visible only once its commit marker is written.

    An interrupted write leaves the table unchanged, and replaying a committed batch is a no-op. Batches must come
    from a single writer, in ascending order. Nothing is ever deleted.

    ``merge_fn`` combines rows across batches, for example by summing counts or keeping the latest version. It is
    applied on read, so a small batch does not rewrite a large table. Once a read would span ``max_pieces``
    directories, the next batch is written as a compacted snapshot of the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        max_pieces: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._fold = merge_fn
        self._max_pieces = max_pieces
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def add(self, batch_id: int, df: DataFrame) -> None:
        commits = self._finished()
        if batch_id in commits:
            return
        if batch_id < max(commits, default=batch_id):
            raise ValueError(
                f"Batch {batch_id} comes after batch {max(commits)} in {self._path}"
            )
        df = df.select(*self._schema.names)
        active_ids = self._pieces(commits)
        commit_type = _PARTIAL
        if self._fold and len(active_ids) >= self._max_pieces:
            df = self._fold(df.union(self._read(active_ids)))
            commit_type = _COMPLETE
        publish(self._spark, self._folder(batch_id), df.write.parquet)
        SharedPath(
            self._spark, f"{self._path}/_finished/{batch_id}.{commit_type}"
        ).write_text("")

    def read(self) -> DataFrame:
        """Return a point-in-time view of the table that is unaffected by later batches."""
        df = self._read(self._pieces(self._finished()))
        return self._fold(df) if self._fold else df

    def has(self, batch_id: int) -> bool:
        return batch_id in self._finished()

    def _read(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _finished(self) -> dict[int, str]:
        markers = (
            name.split(".")
            for name in SharedPath(self._spark, f"{self._path}/_finished").names()
        )
        return {int(batch_id): commit_type for batch_id, commit_type in markers}

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch-{batch_id}"

    @staticmethod
    def _pieces(commits: dict[int, str]) -> list[int]:
        compacted_ids = [
            batch_id
            for batch_id, commit_type in commits.items()
            if commit_type == _COMPLETE
        ]
        return sorted(
            batch_id
            for batch_id in commits
            if not compacted_ids or batch_id >= max(compacted_ids)
        )

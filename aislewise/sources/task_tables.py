"""Parquet tables that Python tasks read directly from storage, for when every task needs every row.

A shuffle would copy the table once per task, and a broadcast would route it through the driver.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.storage import ScratchSpace, get_checkpoint_dir

READ_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class TaskTable:
    """The Parquet files of a snapshot, identified by an Arrow-compatible ``folder`` URI and their file ``names``."""

    folder: str
    names: tuple[str, ...]

    @classmethod
    def of(cls, snapshot_df: DataFrame) -> TaskTable | None:
        """Create a table from a snapshot, or return None if it has no files or tasks cannot open them.

        Tasks cannot open files on a file system that only has a JVM client, for example.
        """
        paths = sorted(snapshot_df.inputFiles())
        if not paths:
            return None
        table = cls.at(paths)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (pa.record_batch({"opens": [table.opens()]}) for _ in batches)

        (result,) = (
            snapshot_df.sparkSession.range(1, numPartitions=1)
            .mapInArrow(probe, "opens boolean")
            .collect()
        )
        return table if result.opens else None

    @classmethod
    def at(cls, paths: Sequence[str]) -> TaskTable:
        """Create a table from the Spark URIs of files in a single directory."""
        # The JVM only percent-encodes ASCII characters in a URI, but Arrow needs non-ASCII characters encoded too.
        directory_uri = quote(posixpath.dirname(paths[0]), safe=":/@%")
        return cls(
            re.sub("^s3[an]:", "s3:", directory_uri),
            tuple(map(posixpath.basename, paths)),
        )

    def opens(self) -> bool:
        """Return whether this process can read the table."""
        try:
            next(self._files())
        except (OSError, pa.ArrowException):
            return False
        return True

    def batches(self, columns: Sequence[str], rows: int) -> Iterator[pa.RecordBatch]:
        """Yield the whole table in batches of at most ``rows`` rows, in a deterministic order."""
        for file in self._files():
            yield from file.iter_batches(rows, columns=list(columns), use_threads=False)

    def _files(self) -> Iterator[pq.ParquetFile]:
        filesystem, directory = FileSystem.from_uri(self.folder)
        for name in self.names:
            with filesystem.open_input_file(posixpath.join(directory, name)) as source:
                yield pq.ParquetFile(
                    source, buffer_size=READ_BUFFER_BYTES, pre_buffer=False
                )


def tasks_can_read(spark: SparkSession) -> bool:
    """Return whether tasks can read tables in the checkpoint directory. The result is cached for the session."""
    return _can_read(spark, get_checkpoint_dir(spark))


@lru_cache(maxsize=1)
def _can_read(spark: SparkSession, _folder: str) -> bool:
    with ScratchSpace(spark) as scratch:
        return (
            TaskTable.of(scratch.snapshot(spark.range(1, numPartitions=1))) is not None
        )

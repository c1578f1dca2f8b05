"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from aislewise.session import is_local


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="aislewise-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/aislewise/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write an eager, reliable checkpoint to avoid recomputing a DataFrame that is read more than once."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(
    df: DataFrame,
    metric: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and observe a sum or count in the same pass. Retried tasks may be counted twice."""
    observation = Observation()
    return (
        materialize_fn(df.observe(observation, metric.alias("total"))),
        observation.get["total"],
    )


def snapshot(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a Parquet table instead of a checkpoint.

    A checkpoint inherits the size estimate of the plan it replaces, and with iterative joins that estimate grows
    without bound. A written table resets the estimate to its actual size, so open-ended loops use one for their state.
    """
    return _write_and_reload(df, new_folder(df.sparkSession, "snapshot"))


class ScratchSpace:
    """A temporary directory for one operator's intermediate tables, deleted when the ``with`` block exits.

    Any result used after the block must first be persisted elsewhere, for example with the module-level ``snapshot``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_folder(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def new_folder(self) -> str:
        return f"{self._folder}/{uuid.uuid4().hex}"

    def snapshot(self, df: DataFrame) -> DataFrame:
        return _write_and_reload(df, self.new_folder())

    def bucketed(
        self, df: DataFrame, keys: Sequence[str], num_buckets: int
    ) -> DataFrame:
        """Write and return a bucketed table that can be joined or grouped on ``keys`` without a shuffle.

        The write does not shuffle either. Input partitioned as by ``repartition(num_buckets, *keys)`` produces one
        file per bucket.
        """
        name = f"aislewise_{uuid.uuid4().hex}"
        df.write.bucketBy(num_buckets, *keys).saveAsTable(
            name, "parquet", path=f"{self._folder}/{name}"
        )
        table = self._spark.table(name)
        # The resolved DataFrame keeps its bucketing metadata, and dropping an external table leaves its files in place.
        self._spark.sql(f"drop table {name}")
        return table


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Publish the output of ``write_fn`` at ``path``, archiving any existing output.

    A replacement is fully staged before it is moved into place, so a failed write leaves the previous output intact.
    The previous output is archived in the sibling ``_replaced`` directory, which Spark's readers ignore.
    """
    if not SharedPath(spark, path).exists():
        write_fn(path)
        return
    staging_path = _unique_sibling_path(path, "_staged")
    write_fn(staging_path)
    archive_existing(spark, path)
    SharedPath(spark, staging_path).move_to(path)
    spark.catalog.refreshByPath(path)


def archive_existing(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` to the sibling ``_replaced`` directory."""
    if SharedPath(spark, path).exists():
        SharedPath(spark, path).move_to(_unique_sibling_path(path, "_replaced"))


def _unique_sibling_path(path: str, subdir: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(
        parent,
        subdir,
        f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
    )


class SharedPath:
    """A path to a small file or a directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def move_to(self, path: str) -> None:
        target = self._jvm.org.apache.hadoop.fs.Path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Could not move {self} to {path}")

    def write_text(self, content: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

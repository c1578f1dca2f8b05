"""Spark session setup and concurrent submission of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark falls back to sort-based aggregation at 128 groups per task. Our sketches are small enough to allow many more.
SKETCH_AGGREGATION_CONFIG = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}
# The JVM does not JIT-compile methods above this size, so generated code for very wide rows is better split up.
CODEGEN_CONFIG = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Without this, shuffle files stay on disk until the driver runs garbage collection, so they accumulate in loops.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# These settings only affect performance: every job produces the same results without them.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Every sort and hash table starts by zeroing a memory page, which defaults to 64 MB on a large heap.
    "spark.buffer.pageSize": "4m",
    # Lets identical stages of a plan, such as loop iterations, reuse the same compiled code.
    "spark.sql.codegen.useIdInClassName": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("aislewise").config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the settings that are not already set on the session.

    Settings are session-wide, so wrap a whole group of concurrent steps rather than using this inside one of them.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

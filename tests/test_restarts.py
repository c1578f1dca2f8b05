"""Check that interrupted jobs resume without data loss, duplicates or recomputation."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import StreamingQuery

from aislewise.plans import files
from aislewise.schema import BASKET_SCHEMA, TABLE_SCHEMAS
from aislewise.sources.outputs import Outputs
from aislewise.sources.storage import SharedPath
from aislewise.sources.tables import fingerprint_table, create_small_df
from aislewise.streaming.batch_table import BatchTable
from aislewise.streaming.invoices import (
    start_basket_stats,
    make_sum_aggregator,
    track_basket_stats,
)
from tests.support import to_indexed_pandas, collect_sorted_rows


def fail_before_marker(monkeypatch, marker: str) -> None:
    """Inject a failure after a batch or stage writes its data, just before it writes its completion marker."""
    original_write_text = SharedPath.write_text

    def write_or_fail(path: SharedPath, content: str) -> None:
        if marker in str(path):
            raise RuntimeError("stopped on purpose")
        original_write_text(path, content)

    monkeypatch.setattr(SharedPath, "write_text", write_or_fail)


def part_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def write_partial_input(
    source_dir: str, target_dir: Path, partial_tables: Sequence[str]
) -> Callable[[], None]:
    """Copy all tables, deferring early, late and scattered rows of `partial_tables`. Return a callback to append them."""
    deferred_rows = {}
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        row_indices = np.arange(len(table))
        is_deferred = ((row_indices % 5 == 1) | (row_indices > 0.8 * len(table))) & (
            name in partial_tables
        )
        if name == "basket_csv":
            is_deferred &= table["file_name"].to_pandas().duplicated().to_numpy()
            is_deferred |= (
                table["file_name"].to_numpy() == table["file_name"][0].as_py()
            )
        (target_dir / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(
            table.filter(~is_deferred), target_dir / f"{name}.parquet" / "first.parquet"
        )
        deferred_rows[target_dir / f"{name}.parquet" / "second.parquet"] = table.filter(
            is_deferred
        )

    def append_deferred_rows() -> None:
        for path, rows in deferred_rows.items():
            if len(rows):
                pq.write_table(rows, path)

    return append_deferred_rows


def test_batch_with_many_customers_reads_only_its_own_state_keys(
    spark, tmp_path, monkeypatch
):
    def make_invoices_df(start: int, end: int):
        goods_expr = """format_string("['item %d', 'item %d']", id div 20000, id % 7 + 100) as list_of_goods"""
        return spark.range(start, end).selectExpr(
            "id as invoice_id", goods_expr, "id % 20000 as customer_id"
        )

    outputs = Outputs(spark, f"{tmp_path}/out", "test")
    input_dir = f"{tmp_path}/in"
    progress, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: progress.extend(query.recentProgress) or original_stop(query),
    )
    start_basket_stats(make_invoices_df(0, 60_000), outputs)
    for start, end in ((59_990, 60_010), (60_000, 60_500)):
        make_invoices_df(start, end).write.mode("append").parquet(input_dir)
        stats = to_indexed_pandas(
            track_basket_stats(
                spark.readStream.schema(BASKET_SCHEMA).parquet(input_dir), outputs
            )
        )

    (initial_operator,), (incremental_operator,) = (
        batch.stateOperators for batch in progress
    )
    assert initial_operator.customMetrics["rocksdbPutCount"] >= 180_000
    assert (
        progress[1].numInputRows == 500
        and incremental_operator.customMetrics["rocksdbGetCount"] == 1500
    )
    assert (
        incremental_operator.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    )
    assert stats.to_numpy().tolist() == [[4, 8, 1]] * 500 + [[3, 6, 0]] * 19_500


def test_batch_writes_are_idempotent_and_visible_only_after_commit(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(
        spark,
        str(tmp_path),
        "key string, n bigint",
        make_sum_aggregator("key"),
        max_pieces=2,
    )
    batch_df = create_small_df(spark, [("a", 1)], "key string, n bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1, 2, 1, 3):
        table.add(batch_id, batch_df)
    fail_before_marker(monkeypatch, "_finished")
    with pytest.raises(RuntimeError):
        table.add(4, batch_df)
    assert collect_sorted_rows(table.read()) == [("a", 4)]


def test_stage_reruns_only_when_inputs_change(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path), "test")
    runs = []
    tokens = [
        outputs.stage("fit", {"clusters": num_clusters}, lambda: runs.append("fit"))
        for num_clusters in (8, 8, 9)
    ]
    assert len(runs) == 2 and tokens[0] == tokens[1] != tokens[2]


def test_table_fingerprint_changes_when_file_is_added(spark, tmp_path):
    fingerprints = []
    for _ in range(2):
        spark.range(1).write.mode("append").parquet(
            f"{tmp_path}/customer_basket.parquet"
        )
        fingerprints += [
            fingerprint_table(spark, str(tmp_path), "customer_basket") for _ in range(2)
        ]
    assert fingerprints[0] == fingerprints[1] != fingerprints[2] == fingerprints[3]


def test_table_fingerprint_changes_when_file_is_modified_in_place(spark, tmp_path):
    spark.range(4, numPartitions=2).write.parquet(f"{tmp_path}/customer_basket.parquet")
    original_fingerprint = fingerprint_table(spark, str(tmp_path), "customer_basket")
    os.utime(max(part_files(tmp_path)), (1e9, 1e9))
    assert (
        fingerprint_table(spark, str(tmp_path), "customer_basket")
        != original_fingerprint
    )

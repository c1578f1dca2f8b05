"""Incremental jobs that update tables from the recorded invoice and customer update feeds.

Each job processes its feed in batches. When rerun with the same ``output_dir``, it resumes from its checkpoint and
processes only new records. If a source table used for initialization has changed, it reprocesses the entire feed.
To consume a live directory instead, pass its stream to the functions in ``aislewise.streaming``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import baskets, rules
from aislewise.operators.clustering.centres import Centres
from aislewise.operators.scaling import MinMaxScaler
from aislewise.plans import views
from aislewise.plans.mining import MIN_CONFIDENCE, MIN_SUPPORT
from aislewise.schema import TABLE_SCHEMAS
from aislewise.sources.outputs import Outputs
from aislewise.sources.storage import archive_existing
from aislewise.sources.tables import fingerprint_tables, read_table
from aislewise.streaming import customers, invoices
from aislewise.streaming.inbox import Inbox

DEFAULT_BATCH_COUNT = 3
# Feed name -> (record key column, arrival order column).
FEED_COLUMNS = {
    "basket_feed": ("invoice_id", "received_at"),
    "customer_updates": ("update_id", "update_id"),
}


def upsert_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Initialize the customer table and upsert new and changed records, keeping the latest version per customer."""
    outputs = Outputs(spark, output_dir, "upsert_customers")
    table = customers.CustomerTable(outputs)
    initialize = partial(table.start, views.customers(spark, data_dir))
    _ensure_initialized(
        outputs,
        data_dir,
        ["customer_info"],
        initialize,
        results=["customers", "quarantine"],
    )
    _merge_batches(outputs, data_dir, "customer_updates", batches, table.merge)
    return table.read()


def merge_basket_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = 2,
) -> DataFrame:
    """Initialize per-customer invoice and product counts from history, then update them incrementally from the feed."""
    outputs = Outputs(spark, output_dir, "merge_basket_stats")
    initialize = partial(
        invoices.start_basket_stats, views.basket_rows(spark, data_dir), outputs
    )
    _ensure_initialized(
        outputs, data_dir, ["customer_basket"], initialize, results=["counts"]
    )
    return invoices.track_basket_stats(
        _replay_as_stream(outputs, data_dir, "basket_feed", batches), outputs
    )


def stream_prepare_baskets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse and write each invoice in the feed exactly once, with item counts and a late-arrival flag."""
    outputs = Outputs(spark, output_dir, "stream_prepare_baskets")
    return invoices.store_prepared_baskets(
        _replay_as_stream(outputs, data_dir, "basket_feed"), outputs
    )


def stream_items_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact invoice and customer counts per item from the feed."""
    outputs = Outputs(spark, output_dir, "stream_items_summary")
    return invoices.track_items(
        _replay_as_stream(outputs, data_dir, "basket_feed"), outputs
    )


def stream_segment_activity(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily basket, customer and item counts per segment, attributing late invoices to their sale date."""
    outputs = Outputs(spark, output_dir, "stream_segment_activity")
    save_segments = partial(outputs.write, "segments", views.segments(spark, data_dir))
    _ensure_initialized(
        outputs,
        data_dir,
        ["customer_segments"],
        save_segments,
        results=["daily_activity"],
    )
    feed = _replay_as_stream(outputs, data_dir, "basket_feed")
    return invoices.track_segment_activity(feed, outputs.read("segments"), outputs)


def stream_checkout_offers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Mine and save per-segment rules from history, then recommend one additional item per invoice in the feed."""
    outputs = Outputs(spark, output_dir, "stream_checkout_offers")

    def save_rules() -> None:
        rules_df = rules.mine_rules(
            views.segment_index(spark, data_dir),
            MIN_SUPPORT,
            "confidence",
            MIN_CONFIDENCE,
        )
        outputs.write("rules", rules_df)

    _ensure_initialized(
        outputs,
        data_dir,
        ["customer_basket", "customer_segments"],
        save_rules,
        results=["offers"],
    )
    feed = _replay_as_stream(outputs, data_dir, "basket_feed")
    return invoices.store_checkout_offers(
        feed, views.segments(spark, data_dir), outputs.read("rules"), outputs
    )


def stream_customer_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write incoming customer records that violate a data quality rule, and count violations per day and rule."""
    outputs = Outputs(spark, output_dir, "stream_customer_audit")

    def save_stats() -> None:
        outputs.write(
            "basket_stats", baskets.basket_stats(views.basket_rows(spark, data_dir))
        )

    _ensure_initialized(
        outputs, data_dir, ["customer_basket"], save_stats, results=["inconsistencies"]
    )
    updates = _replay_as_stream(outputs, data_dir, "customer_updates")
    violations_df = customers.audit_updates(
        updates, outputs.read("basket_stats"), outputs
    )
    return violations_df.groupBy("change_day", "inconsistency").agg(
        F.count("*").alias("violations")
    )


def stream_segment_scoring(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save each segment's spending centroid, then assign new and changed customers to the nearest centroid."""
    outputs = Outputs(spark, output_dir, "stream_segment_scoring")

    def save_model() -> None:
        points, scaler = views.spending_points_and_scaler(spark, data_dir)
        centres = Centres.of_groups(
            views.with_segment(points, spark, data_dir), "segment"
        )
        outputs.write("scaler", scaler.to_table(spark))
        outputs.write("centres", centres.to_table(spark))

    _ensure_initialized(
        outputs,
        data_dir,
        ["customer_info", "customer_segments"],
        save_model,
        results=["labels", "quarantine"],
    )
    scaler = MinMaxScaler.from_table(outputs.read("scaler"))
    centres = Centres.from_table(outputs.read("centres"))
    updates = _replay_as_stream(outputs, data_dir, "customer_updates")
    return customers.score_updates(updates, scaler, centres, outputs).drop("changed_at")


def _ensure_initialized(
    outputs: Outputs,
    data_dir: str,
    tables: Sequence[str],
    start: Callable[[], None],
    results: Sequence[str],
) -> None:
    """Call ``start`` on the first run or when ``tables`` change, archiving any previous progress and ``results``."""

    def reinitialize() -> None:
        for name in ("_progress", *results):
            archive_existing(outputs.spark, outputs.path(name))
        start()

    outputs.stage(
        "start", fingerprint_tables(outputs.spark, data_dir, *tables), reinitialize
    )


def _prepare_inbox(outputs: Outputs, data_dir: str, name: str, batches: int) -> Inbox:
    inbox = Inbox(outputs.spark, outputs.path("inbox"))
    inbox.receive(
        read_table(outputs.spark, data_dir, name, spread=True),
        *FEED_COLUMNS[name],
        batches,
    )
    return inbox


def _merge_batches(
    outputs: Outputs,
    data_dir: str,
    name: str,
    batches: int,
    merge: Callable[[int, DataFrame], None],
) -> None:
    for batch_id, batch_dir in enumerate(
        _prepare_inbox(outputs, data_dir, name, batches).deliveries(), start=1
    ):
        merge(
            batch_id, outputs.spark.read.schema(TABLE_SCHEMAS[name]).parquet(batch_dir)
        )


def _replay_as_stream(
    outputs: Outputs, data_dir: str, name: str, batches: int = DEFAULT_BATCH_COUNT
) -> DataFrame:
    return _prepare_inbox(outputs, data_dir, name, batches).as_stream(
        TABLE_SCHEMAS[name], batches
    )

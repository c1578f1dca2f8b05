"""Incrementally maintained tables built from the point-of-sale invoice feed.

Each function takes the feed as a stream, processes the records that arrived since its last run in the same output
directory, and returns the updated table. An invoice is counted once, even if it is redelivered or arrives late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numbers import utc_date
from aislewise.operators import baskets
from aislewise.operators.joins import Lookup
from aislewise.operators.offers import Recommender
from aislewise.schema import CUSTOMER_ID, exclude_columns
from aislewise.session import default_settings, run_concurrently
from aislewise.sources.outputs import Outputs
from aislewise.streaming.batch_table import BatchTable
from aislewise.streaming.feeds import (
    SEEDED_STATE_CONFIG,
    deduplicate_stream,
    max_batch_bytes,
    process_available,
)

LATE_HOURS = 24

_IS_LATE = (
    f"unix_micros(received_at) - unix_micros(issued_at) > {LATE_HOURS * 3_600_000_000}L"
)


def make_sum_aggregator(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups a DataFrame by ``keys`` and sums all other columns."""
    return lambda df: df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in exclude_columns(df.columns, *keys)]
    )


def store_prepared_baskets(feed: DataFrame, outputs: Outputs) -> DataFrame:
    """Append parsed invoices with their item counts, and quarantine those with a malformed item list."""

    def prepare_baskets(invoices_df: DataFrame) -> DataFrame:
        parsed_df = baskets.filter_valid_baskets(invoices_df).withColumn(
            "late", F.expr(_IS_LATE)
        )
        count_cols = ["items_count", "distinct_items_count"]
        return baskets.with_item_counts(parsed_df).select(
            "invoice_id", CUSTOMER_ID, "issued_at", "goods", *count_cols, "late"
        )

    table = BatchTable(
        outputs.spark, outputs.path("baskets"), prepare_baskets(feed).schema
    )
    quarantine = BatchTable(outputs.spark, outputs.path("quarantine"), feed.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: table.add(batch_id, prepare_baskets(batch_df)),
            lambda: quarantine.add(batch_id, baskets.malformed(batch_df)),
        )

    process_available(
        deduplicate_stream(feed, ["invoice_id"]),
        outputs.path("_progress"),
        process_batch,
    )
    return table.read()


def track_items(feed: DataFrame, outputs: Outputs) -> DataFrame:
    """Maintain exact distinct invoice and customer counts per item.

    The deduplication state holds invoice ids and (customer, item) pairs, so each batch only counts unseen keys.
    """
    events_df = baskets.build_item_sets(feed).selectExpr(
        """inline(concat(
               array(struct(invoice_id, null as customer_id, null as item, items)),
               transform(if(customer_id is null, array(), items),
                         one -> struct(null as invoice_id, customer_id, one as item, null as items))))"""
    )
    schema = "item string, invoice_count bigint, customer_count bigint"
    summary = BatchTable(
        outputs.spark,
        outputs.path("items"),
        schema,
        make_sum_aggregator("item"),
        max_pieces=1,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        exploded_df = batch_df.selectExpr(
            "invoice_id", CUSTOMER_ID, "explode(coalesce(items, array(item))) as item"
        )
        count_exprs = [
            F.count("invoice_id").alias("invoice_count"),
            F.count(CUSTOMER_ID).alias("customer_count"),
        ]
        summary.add(batch_id, exploded_df.groupBy("item").agg(*count_exprs))

    process_available(
        deduplicate_stream(events_df, ["invoice_id", CUSTOMER_ID, "item"]),
        outputs.path("_progress"),
        process_batch,
    )
    return summary.read()


def track_segment_activity(
    feed: DataFrame, segments: DataFrame, outputs: Outputs
) -> DataFrame:
    """Maintain counts of baskets, distinct customers, items and late baskets per segment and sale date.

    Each invoice emits an extra row with a null invoice id. Deduplication keeps one such row per customer and day.
    """
    events_df = baskets.filter_valid_baskets(
        feed.filter(F.col(CUSTOMER_ID).isNotNull())
    ).select(
        F.explode(F.array("invoice_id", F.lit(None))).alias("invoice_id"),
        utc_date("issued_at").alias("sale_day"),
        CUSTOMER_ID,
        F.array_size("goods").alias("items"),
        F.expr(_IS_LATE).alias("late"),
    )
    schema = "sale_day date, segment int, baskets bigint, customers bigint, item_count bigint, late_baskets bigint"
    sum_by_day_and_segment = make_sum_aggregator("sale_day", "segment")
    daily_table = BatchTable(
        outputs.spark,
        outputs.path("daily_activity"),
        schema,
        sum_by_day_and_segment,
        max_pieces=1,
    )
    segment_lookup = Lookup.of(segments)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = segment_lookup.join(batch_df, CUSTOMER_ID).selectExpr(
            "sale_day",
            "segment",
            "int(invoice_id is not null) as baskets",
            "int(invoice_id is null) as customers",
            "if(invoice_id is not null, items, 0) as item_count",
            "int(invoice_id is not null and late) as late_baskets",
        )
        daily_table.add(batch_id, sum_by_day_and_segment(increments_df))

    deduplicated_df = deduplicate_stream(
        events_df, ["invoice_id", "sale_day", CUSTOMER_ID]
    )
    process_available(deduplicated_df, outputs.path("_progress"), process_batch)
    return daily_table.read()


def store_checkout_offers(
    feed: DataFrame, segments: DataFrame, rules: DataFrame, outputs: Outputs
) -> DataFrame:
    """Append the top recommended additional item per invoice, using the rules for the customer's segment."""
    recommender = Recommender.from_rules(rules, "segment")
    segment_lookup = Lookup.of(segments)
    schema = (
        "invoice_id bigint, customer_id bigint, segment int, item string, lift double"
    )
    offers = BatchTable(outputs.spark, outputs.path("offers"), schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        item_sets_df = baskets.build_item_sets(
            segment_lookup.join(batch_df, CUSTOMER_ID)
        )
        offers.add(
            batch_id,
            recommender.offers(item_sets_df, ["invoice_id", CUSTOMER_ID], count=1),
        )

    process_available(
        deduplicate_stream(feed, ["invoice_id"]),
        outputs.path("_progress"),
        process_batch,
    )
    return offers.read()


def start_basket_stats(history: DataFrame, outputs: Outputs) -> None:
    """Store each customer's historical invoices and items as the initial state for ``track_basket_stats``."""
    facts_df = outputs.store("history_facts", baskets.distinct_purchase_facts(history))
    outputs.write("history_counts", baskets.count_facts(facts_df))


def track_basket_stats(feed: DataFrame, outputs: Outputs) -> DataFrame:
    """Maintain per-customer counts of distinct invoices, distinct products and invoices not in the history.

    Each purchase fact is a key in the streaming state, which the first batches seed from ``start_basket_stats``. Later
    batches look up only their own facts and count the new ones, so their cost does not grow with the history. Facts of
    high-volume customers are distributed across all tasks, which avoids skew.
    """
    spark = outputs.spark
    incoming_df = baskets.build_purchase_facts(feed)
    reader = spark.readStream.schema(incoming_df.schema).option(
        "maxBytesPerTrigger", max_batch_bytes(spark)
    )
    history_df = reader.parquet(outputs.path("history_facts"))
    schema = "customer_id bigint, invoices bigint, products bigint"
    counts = BatchTable(
        spark, outputs.path("counts"), schema, make_sum_aggregator(CUSTOMER_ID)
    )

    def process_batch(increments_df: DataFrame, batch_id: int) -> None:
        counts.add(batch_id, increments_df)

    deduplicated_df = deduplicate_stream(incoming_df, incoming_df.columns, history_df)
    with default_settings(spark, SEEDED_STATE_CONFIG):
        process_available(
            deduplicated_df,
            outputs.path("_progress"),
            process_batch,
            summarise=baskets.count_facts,
        )
    history_counts_df = outputs.read("history_counts").selectExpr(
        CUSTOMER_ID, "invoices as earlier"
    )
    stats_df = counts.read().join(history_counts_df, CUSTOMER_ID, "left")
    stats_df = stats_df.withColumn(
        "new_invoices", F.col("invoices") - F.zeroifnull("earlier")
    )
    return baskets.to_basket_stats(stats_df.drop("earlier"))

"""Market basket analysis jobs: item summaries, frequent itemsets, association rules and recommendations.

Every row with a well-formed item list counts as one basket, including duplicates and empty lists. Items are matched
exactly, and thresholds are compared as exact fractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import baskets, rules
from aislewise.operators.itemsets import BasketIndex
from aislewise.operators.joins import lookup_join
from aislewise.operators.offers import Recommender
from aislewise.operators.segments import with_share
from aislewise.plans import views
from aislewise.schema import CUSTOMER_ID
from aislewise.session import (
    SKETCH_AGGREGATION_CONFIG,
    default_settings,
    run_concurrently,
)
from aislewise.sources.outputs import Outputs
from aislewise.sources.storage import materialize, publish, snapshot
from aislewise.sources.tables import read_table, create_small_df

MIN_SUPPORT = 0.2
MIN_CONFIDENCE = 0.6
RARE_MIN_SUPPORT = 0.01

_MAIN_METRICS = ("support", "confidence", "lift")


def items_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct invoices and distinct customers per item."""
    return _item_summary_for_export(
        baskets.filter_valid_baskets(views.basket_rows(spark, data_dir))
    )


def approx_items_summary(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct invoices and customers per item by merging stored sketches of the history and the feed."""
    outputs = Outputs(spark, output_dir, "approx_items_summary")

    def save_sketches(table: str) -> DataFrame:
        parsed_df = baskets.filter_valid_baskets(
            read_table(spark, data_dir, table, spread=True)
        )
        return outputs.store(
            f"sketches/{table}", baskets.build_item_sketches(parsed_df)
        )

    with default_settings(spark, SKETCH_AGGREGATION_CONFIG):
        history, feed = run_concurrently(
            spark,
            lambda: save_sketches("customer_basket"),
            lambda: save_sketches("basket_feed"),
        )
    return baskets.estimate_item_summary(history.union(feed))


def prepare_baskets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse baskets, add item counts, quarantine malformed rows, and export the baskets and the item summary."""
    outputs = Outputs(spark, output_dir, "prepare_baskets")
    return export_parsed_baskets(outputs, store_parsed_baskets(outputs, data_dir))


def store_parsed_baskets(outputs: Outputs, data_dir: str) -> DataFrame:
    """Write all baskets with their parsed ``goods``, retaining the raw text only for malformed lists."""
    parsed_df = baskets.with_goods(views.basket_rows(outputs.spark, data_dir))
    return outputs.store(
        "parsed",
        parsed_df.withColumn(
            "list_of_goods", F.expr("if(goods is null, list_of_goods, '')")
        ),
    )


def export_parsed_baskets(outputs: Outputs, parsed_df: DataFrame) -> DataFrame:
    """Write the quarantine, baskets and item summary from ``store_parsed_baskets`` output; return the valid baskets."""
    valid_df = baskets.with_item_counts(
        parsed_df.filter("goods is not null").drop("list_of_goods")
    )
    run_concurrently(
        outputs.spark,
        lambda: outputs.write(
            "quarantine", parsed_df.filter("goods is null").drop("goods")
        ),
        lambda: outputs.export("baskets", valid_df),
        lambda: outputs.export(
            "items_summary", _item_summary_for_export(valid_df).orderBy("list_of_goods")
        ),
    )
    return valid_df


def basket_one_hot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    segment: int | None = None,
) -> DataFrame:
    """One-hot encode each basket as a sparse row of its segment's basket-by-item matrix.

    Writes every segment's vocabulary and the dense matrix for one ``segment`` (the lowest by default). The matrix is
    split into one table per band of columns, with ``basket_no`` as the join key.
    """
    outputs = Outputs(spark, output_dir, "basket_one_hot")
    labelled_df = views.segment_baskets(spark, data_dir)
    vocabulary = outputs.store("vocabulary", baskets.vocabulary(labelled_df, "segment"))
    sparse_df = baskets.sparse_one_hot(labelled_df, vocabulary, "segment")
    sparse_df = outputs.store(
        "rows", sparse_df.withColumn("basket_no", F.monotonically_increasing_id())
    )
    in_segment = F.col("segment") == (
        vocabulary.agg(F.min("segment")).first()[0] if segment is None else segment
    )

    def write_bands(path: str) -> None:
        for i, band_df in enumerate(
            baskets.dense_one_hot(
                sparse_df.filter(in_segment), vocabulary.filter(in_segment)
            )
        ):
            band_df.write.parquet(f"{path}/band-{i}")

    publish(spark, outputs.path("matrix"), write_bands)
    return sparse_df.select("segment", "invoice_id", CUSTOMER_ID, "width", "positions")


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    max_length: int | None = None,
) -> DataFrame:
    """Find the itemsets whose support across all baskets is at least ``min_support``."""
    itemsets_df = _build_global_index(spark, data_dir).frequent_itemsets(
        min_support, max_length
    )
    return itemsets_df.selectExpr("itemset", "baskets", "baskets / total as support")


def approx_frequent_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = RARE_MIN_SUPPORT
) -> DataFrame:
    """Find frequent itemsets at a low minimum support, for consumers that only need approximate support values.

    The results are still exact: once baskets are parsed, counting is too cheap to justify any approximation error.
    """
    return frequent_itemsets(spark, data_dir, min_support=min_support).drop("baskets")


def association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    measure: str = "confidence",
    threshold: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules from all baskets and write them with all metrics, sorted by descending lift."""
    rules_df = _mine_global_rules(spark, data_dir, min_support, measure, threshold)
    return Outputs(spark, output_dir, "association_rules").store(
        "rules", rules.sort_by_lift(rules_df)
    )


def rules_by_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = RARE_MIN_SUPPORT,
    measure: str = "lift",
    threshold: float = 2,
) -> DataFrame:
    """Find rare but strong associations by filtering rules on lift at a low minimum support."""
    return _mine_global_rules(spark, data_dir, min_support, measure, threshold).select(
        *rules.RULE_SIDES, *_MAIN_METRICS
    )


def segment_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    measure: str = "confidence",
    threshold: float = MIN_CONFIDENCE,
    min_baskets: int = 1,
    max_length: int | None = None,
) -> DataFrame:
    """Mine per-segment association rules for promotions, and write them along with counts of excluded baskets."""
    rules.validate_metric(measure)
    outputs = Outputs(spark, output_dir, "segment_rules")
    labelled_df = lookup_join(
        views.basket_rows(spark, data_dir),
        views.segments(spark, data_dir),
        CUSTOMER_ID,
        "left",
    )
    index = BasketIndex.build(
        baskets.to_distinct_items(baskets.with_goods(labelled_df)), "segment"
    )
    excluded_counts_df = create_small_df(
        spark,
        [index.left_out.values()],
        ", ".join(f"{name} bigint" for name in index.left_out),
    )

    def save_rules() -> DataFrame:
        rules_df = rules.mine_rules(
            index, min_support, measure, threshold, min_baskets, max_length
        )
        return outputs.store(
            "rules", rules.sort_by_lift(rules_df, ["segment"]), partition_by=["segment"]
        )

    rules_df, _ = run_concurrently(
        spark, save_rules, lambda: outputs.write("left_out", excluded_counts_df)
    )
    return rules_df.select(
        "segment",
        *rules.RULE_SIDES,
        "antecedent_support",
        "consequent_support",
        *_MAIN_METRICS,
    )


def segment_top_items(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    min_support: float = RARE_MIN_SUPPORT,
) -> DataFrame:
    """Return each segment's top items, ranked by lift over the overall purchase rate."""
    return rules.top_items_by_lift(
        views.segment_index(spark, data_dir), count, min_support
    )


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product category distribution of each segment's baskets."""
    mix_df = baskets.category_mix(
        views.segment_baskets(spark, data_dir),
        _load_item_categories(spark, data_dir),
        "segment",
    )
    shares_df = with_share(materialize(mix_df), "item_count", "segment", "item_share")
    return shares_df.select(
        "segment", "category", "item_count", "item_share", "baskets", "customers"
    )


def segment_category_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine per-segment association rules between product categories, for cross-category campaigns."""
    labelled_df = views.segment_baskets(spark, data_dir).select("segment", "items")
    mapped_df = baskets.map_items(
        labelled_df, _load_item_categories(spark, data_dir), "category", "categories"
    )
    index = BasketIndex.build(
        mapped_df.withColumn("items", F.array_distinct("categories")), "segment"
    )
    rules_df = rules.mine_rules(index, min_support, "confidence", min_confidence)
    return rules_df.select("segment", *rules.RULE_SIDES, *_MAIN_METRICS)


def segment_rule_contrast(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Evaluate each segment's rules on all other segments' baskets to identify segment-specific rules."""
    index = views.segment_index(spark, data_dir)
    rules_df = materialize(
        rules.mine_rules(index, min_support, "confidence", min_confidence)
    )
    evaluated_df = rules.with_out_of_group_counts(rules_df, index).withColumn(
        "distinctive", ~rules.meets_min_confidence(min_confidence)
    )
    return _rule_validation_report(evaluated_df, "other", "distinctive")


def rules_on_new_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Validate each segment's rules on its feed invoices, excluding those already in the mined history."""

    def mine_segment_rules() -> DataFrame:
        index = views.segment_index(spark, data_dir)
        return materialize(
            rules.mine_rules(index, min_support, "confidence", min_confidence)
        )

    def build_holdout_index() -> BasketIndex:
        history_ids_df = (
            read_table(spark, data_dir, "customer_basket")
            .select("invoice_id")
            .distinct()
        )
        feed = (
            read_table(spark, data_dir, "basket_feed")
            .select("invoice_id", "list_of_goods", CUSTOMER_ID)
            .distinct()
        )
        holdout_df = feed.join(history_ids_df, "invoice_id", "left_anti")
        return BasketIndex.build(
            baskets.build_labelled_item_sets(
                holdout_df, views.segments(spark, data_dir)
            ),
            "segment",
        )

    evaluated_df = rules.with_in_group_counts(
        *run_concurrently(spark, mine_segment_rules, build_holdout_index)
    )
    return _rule_validation_report(
        evaluated_df.withColumn("holds", rules.meets_min_confidence(min_confidence)),
        "new",
        "holds",
    )


def customer_offers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 3,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend the top items each customer has never bought, based on their segment's association rules."""
    recommender, histories = _build_recommender_and_histories(
        spark, data_dir, min_support, min_confidence
    )
    offers = recommender.offers(histories, [CUSTOMER_ID], count)
    output_df = offers.select(CUSTOMER_ID, "position", "segment", "item", "lift")
    return Outputs(spark, output_dir, "customer_offers").store(
        "offers", output_df, partition_by=["segment"]
    )


def segment_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 3,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Select each segment's top cross-sell campaigns by audience size.

    The ``audience`` counts the segment's customers who have bought all the ``antecedents`` but never the ``item``.
    """
    recommender, histories = _build_recommender_and_histories(
        spark, data_dir, min_support, min_confidence
    )
    campaigns = recommender.campaigns(histories, count)
    return campaigns.select(
        "segment", "position", "antecedents", "item", "lift", "audience"
    )


def _build_recommender_and_histories(
    spark: SparkSession, data_dir: str, min_support: float, min_confidence: float
) -> tuple[Recommender, DataFrame]:
    labelled_df = snapshot(views.segment_baskets(spark, data_dir).drop("invoice_id"))
    rules_df = rules.mine_rules(
        BasketIndex.build(labelled_df, "segment"),
        min_support,
        "confidence",
        min_confidence,
    )
    recommender = Recommender.from_rules(rules_df, "segment")
    return recommender, recommender.histories(labelled_df)


def _build_global_index(spark: SparkSession, data_dir: str) -> BasketIndex:
    return BasketIndex.build(
        baskets.build_item_sets(views.basket_rows(spark, data_dir))
    )


def _mine_global_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float,
    measure: str,
    threshold: float,
) -> DataFrame:
    rules.validate_metric(measure)
    return rules.mine_rules(
        _build_global_index(spark, data_dir), min_support, measure, threshold
    )


def _load_item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        baskets.build_category_lookup(read_table(spark, data_dir, "product_mapping"))
    )


def _item_summary_for_export(parsed_df: DataFrame) -> DataFrame:
    return baskets.summarise_items(parsed_df).withColumnRenamed("item", "list_of_goods")


def _rule_validation_report(
    evaluated_df: DataFrame, prefix: str, flag_column: str
) -> DataFrame:
    return evaluated_df.selectExpr(
        "segment",
        *rules.RULE_SIDES,
        "confidence",
        f"antecedent as {prefix}_antecedent",
        f"`both` as {prefix}_both",
        f"try_divide(`both`, antecedent) as {prefix}_confidence",
        flag_column,
    )

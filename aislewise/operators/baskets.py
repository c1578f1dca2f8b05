"""Parsing, aggregation and data quality checks for baskets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aislewise.functions.goods import is_valid_list, parse_goods
from aislewise.functions.sql import evaluate_once, quoted, text
from aislewise.operators.joins import fits_broadcast, is_frequent, lookup_join
from aislewise.operators.ranking import with_index
from aislewise.operators.spatial.arrays import to_list_array
from aislewise.schema import CUSTOMER_ID, exclude_columns
from aislewise.sources.storage import materialize

COLUMNS_PER_BATCH = 1000
UNMAPPED = "unmapped"
# Baskets are collected into one row per invoice or customer, except for hot keys that may hold this share of all rows.
HOT_KEY_SHARE = 0.001


def with_goods(baskets: DataFrame) -> DataFrame:
    """Parse ``list_of_goods`` into ``goods`` (null if malformed), unless that column already exists."""
    if "goods" in baskets.columns:
        return baskets
    return baskets.withColumn(
        "goods", evaluate_once(parse_goods(F.col("list_of_goods")))
    )


def filter_valid_baskets(baskets: DataFrame) -> DataFrame:
    """Keep rows with a valid ``list_of_goods`` and replace it with the parsed ``goods`` array."""
    return with_goods(baskets).filter("goods is not null").drop("list_of_goods")


def malformed(baskets: DataFrame) -> DataFrame:
    """Return the raw rows that ``filter_valid_baskets`` rejects."""
    return baskets.filter(~is_valid_list(F.col("list_of_goods")))


def with_item_counts(baskets: DataFrame) -> DataFrame:
    """Add the total and distinct item counts of ``goods``."""
    return baskets.withColumns(
        {
            "items_count": F.array_size("goods"),
            "distinct_items_count": F.array_size(F.array_distinct("goods")),
        }
    )


def with_text_sizes(baskets: DataFrame) -> DataFrame:
    """Add the length of the raw ``list_of_goods`` and the number of characters that occur in it exactly once."""
    occurs_once = (
        "symbol -> length(list_of_goods) - length(replace(list_of_goods, symbol)) = 1"
    )
    singleton_count = F.expr(
        f"array_size(filter(array_distinct(split(list_of_goods, '')), {occurs_once}))"
    )
    return baskets.withColumns(
        {"characters": F.length("list_of_goods"), "lone_characters": singleton_count}
    )


def to_distinct_items(baskets: DataFrame) -> DataFrame:
    """Replace ``goods`` with the deduplicated ``items`` array used for itemset mining."""
    return baskets.withColumn("items", F.array_distinct("goods")).drop("goods")


def build_item_sets(baskets: DataFrame) -> DataFrame:
    """Return the valid baskets with their distinct ``items``."""
    return to_distinct_items(filter_valid_baskets(baskets))


def build_labelled_item_sets(baskets: DataFrame, labels: DataFrame) -> DataFrame:
    """Build item sets for labelled customers, including each customer's label."""
    return build_item_sets(lookup_join(baskets, labels, CUSTOMER_ID))


def summarise_items(baskets: DataFrame) -> DataFrame:
    """Count distinct invoices and customers per item in the parsed baskets.

    Whole baskets are shuffled once by invoice and once by customer, and are exploded only after deduplication within
    each key. Hot keys are salted to spread them across tasks, and their items are deduplicated in a second aggregation.
    """
    keyed = baskets.selectExpr(
        f"posexplode(array(invoice_id, {CUSTOMER_ID})) as (role, key)", "goods"
    )
    is_hot_key = is_frequent(keyed, "xxhash64(role, key)", HOT_KEY_SHARE / 2)
    return (
        keyed.withColumn(
            "salt", F.when(is_hot_key, F.xxhash64("goods", F.spark_partition_id()))
        )
        .repartition("key", "role", "salt")
        .groupBy("key", "role", "salt")
        .agg(F.array_distinct(F.flatten(F.collect_set("goods"))).alias("items"))
        .selectExpr(
            "key",
            "role",
            "if(salt is null, null, key) as busy_key",
            "explode(items) as item",
        )
        .groupBy("item", "role", "busy_key")
        .agg(F.expr("if(busy_key is null, count(key), 1) as keys"))
        .groupBy("item")
        .agg(
            F.expr("sum(if(role = 0, keys, 0)) as invoice_count"),
            F.expr("sum(if(role = 1, keys, 0)) as customer_count"),
        )
    )


def build_item_sketches(baskets: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of each item's invoices and customers, about ``2 ** precision_bits`` bytes each."""
    return (
        baskets.select("invoice_id", CUSTOMER_ID, F.explode("goods").alias("item"))
        .groupBy("item")
        .agg(
            F.hll_sketch_agg("invoice_id", precision_bits).alias("invoices"),
            F.hll_sketch_agg(CUSTOMER_ID, precision_bits).alias("customers"),
        )
    )


def estimate_item_summary(sketches: DataFrame) -> DataFrame:
    """Approximate ``summarise_items`` by merging each item's sketches, without double-counting overlaps."""
    return sketches.groupBy("item").agg(
        F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias("invoice_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_count"),
    )


def build_purchase_facts(baskets: DataFrame) -> DataFrame:
    """Explode baskets into per-customer invoice rows (``item`` null) and item rows (``invoice_id`` null).

    Duplicates are kept. A basket with no invoice id yields a row with both null, so every customer is represented.
    """
    with_customer = baskets.filter(F.col(CUSTOMER_ID).isNotNull())
    entries = F.concat(
        F.array(F.lit(None).cast("string")), F.coalesce("goods", F.array())
    )
    return (
        with_goods(with_customer)
        .select(CUSTOMER_ID, "invoice_id", F.explode(entries).alias("item"))
        .selectExpr(
            CUSTOMER_ID, "if(item is null, invoice_id, null) as invoice_id", "item"
        )
    )


def count_facts(facts: DataFrame) -> DataFrame:
    """Count ``invoices`` and ``products`` per customer from deduplicated purchase facts."""
    return facts.groupBy(CUSTOMER_ID).agg(
        F.count("invoice_id").alias("invoices"), F.count("item").alias("products")
    )


def to_basket_stats(counts: DataFrame) -> DataFrame:
    """Convert ``count_facts`` output to customer features, which are null for customers with no invoices."""
    return counts.withColumns(
        {
            "invoices": F.expr("nullif(invoices, 0)"),
            "products": F.expr("if(invoices > 0, products, null)"),
        }
    ).withColumnsRenamed(
        {"invoices": "distinct_invoice_sum", "products": "distinct_products_sum"}
    )


def basket_stats(baskets: DataFrame) -> DataFrame:
    """Count each customer's distinct invoices (including those with malformed lists) and distinct products."""
    regular_groups, hot_key_facts = _split_by_customer_skew(baskets)
    counts = regular_groups.agg(
        F.array_size(F.collect_set("invoice_id")).alias("invoices"),
        F.array_size(F.array_distinct(F.flatten(F.collect_list("goods")))).alias(
            "products"
        ),
    )
    return to_basket_stats(count_facts(hot_key_facts).union(counts))


def distinct_purchase_facts(baskets: DataFrame) -> DataFrame:
    """Return deduplicated purchase facts. Except for hot keys, a customer's facts are contiguous and never shuffled."""
    regular_groups, hot_key_facts = _split_by_customer_skew(baskets)
    # Wrap the invoice id in a struct so that collect_set keeps nulls.
    aggregated = regular_groups.agg(
        F.collect_set(F.struct("invoice_id")).alias("invoices"),
        F.array_distinct(F.flatten(F.collect_list("goods"))).alias("items"),
    )
    facts_sql = """concat(transform(invoices, one -> struct(one.invoice_id as invoice_id, string(null) as item)),
                      transform(items, one -> struct(null as invoice_id, one as item)))"""
    return hot_key_facts.union(
        aggregated.selectExpr(CUSTOMER_ID, f"inline({facts_sql})")
    )


def _split_by_customer_skew(baskets: DataFrame) -> tuple[GroupedData, DataFrame]:
    """Return regular customers' parsed baskets grouped by customer, and distinct purchase facts for hot keys.

    Regular customers' baskets are shuffled as raw list text, which is smaller than the parsed items. Only hot keys are
    exploded before the shuffle, so that no single task receives all of their rows.
    """
    with_customer = baskets.filter(F.col(CUSTOMER_ID).isNotNull())
    is_hot_key = is_frequent(
        with_customer, f"xxhash64({CUSTOMER_ID})", HOT_KEY_SHARE / 2
    )
    regular_baskets = with_goods(
        with_customer.filter(~is_hot_key).repartition(CUSTOMER_ID)
    )
    return (
        regular_baskets.groupBy(CUSTOMER_ID),
        build_purchase_facts(with_customer.filter(is_hot_key)).distinct(),
    )


def build_category_lookup(mapping: DataFrame) -> DataFrame:
    """Return one ``category`` per mapped ``item``, taking the first in code point order if there are several."""
    valid_mapping = mapping.filter("product_name is not null and category is not null")
    return valid_mapping.groupBy(F.col("product_name").alias("item")).agg(
        F.min("category").alias("category")
    )


def map_items(
    baskets: DataFrame, lookup: DataFrame, value: str, output_col: str
) -> DataFrame:
    """Replace ``items`` with ``output_col``, an unordered array of the lookup's ``value`` for each matched item.

    The join keys are ``item`` and any other columns the lookup shares with the baskets. A lookup small enough to
    broadcast is applied without a shuffle; otherwise the baskets are exploded, joined and re-aggregated.
    """
    extra_keys = exclude_columns(lookup.columns, "item", value)
    if fits_broadcast(lookup):
        return baskets.withColumn(
            output_col, _batch_hash_lookup(lookup, extra_keys, value)
        ).drop("items")
    # Baskets may be exact duplicates, so add a surrogate key and materialize it to keep it stable.
    keyed = materialize(baskets.withColumn("_basket", F.monotonically_increasing_id()))
    passthrough_cols = exclude_columns(keyed.columns, "items")
    exploded = keyed.select(*passthrough_cols, F.explode_outer("items").alias("item"))
    joined = lookup_join(exploded, lookup, [*extra_keys, "item"], "left")
    return (
        joined.groupBy(*passthrough_cols)
        .agg(F.collect_list(value).alias(output_col))
        .drop("_basket")
    )


def category_mix(baskets: DataFrame, categories: DataFrame, by: str) -> DataFrame:
    """Count items, baskets and distinct customers per group and category."""
    with_length = baskets.selectExpr(by, CUSTOMER_ID, "items", "size(items) as length")
    item_categories = F.expr(
        f"concat(mapped, array_repeat({text(UNMAPPED)}, length - size(mapped)))"
    )
    return (
        map_items(with_length, categories, "category", "mapped")
        .withColumn("entries", item_categories)
        .withColumn("category", F.explode(F.array_distinct("entries")))
        .groupBy(by, "category")
        .agg(
            F.expr(
                "sum(size(entries) - size(array_remove(entries, category))) as item_count"
            ),
            F.count("*").alias("baskets"),
            F.count_distinct(CUSTOMER_ID).alias("customers"),
        )
    )


def vocabulary(baskets: DataFrame, by: str) -> DataFrame:
    """Return each group's distinct items with their zero-based ``position`` in code point order."""
    items = baskets.select(by, F.explode("items").alias("item")).distinct()
    return with_index(items, "position", ["item"], by=[by]).withColumn(
        "position", F.col("position").cast("int")
    )


def sparse_one_hot(baskets: DataFrame, items: DataFrame, by: str) -> DataFrame:
    """One-hot encode each basket as its group's vocabulary size (``width``) and its item indices (``positions``)."""
    widths = items.groupBy(by).agg(F.count("*").cast("int").alias("width"))
    encoded = map_items(baskets, items, "position", "positions").withColumn(
        "positions", F.sort_array("positions")
    )
    return lookup_join(encoded, widths, by, "left").fillna({"width": 0})


def dense_one_hot(rows: DataFrame, items: DataFrame) -> Iterator[DataFrame]:
    """Expand one group's ``sparse_one_hot`` rows to a boolean column per vocabulary item, yielding column batches.

    Columns are named ``<position>: <item>`` because Spark resolves column names case-insensitively.
    """
    for start in range(0, max(items.count(), 1), COLUMNS_PER_BATCH):
        batch = items.filter(
            F.col("position").between(start, start + COLUMNS_PER_BATCH - 1)
        ).select("position", "item")
        flags = [
            f"array_contains(positions, {i}) as {quoted(f'{i}: {item}')}"
            for i, item in sorted(batch.collect())
        ]
        yield rows.selectExpr("* except (width, positions)", *flags)


def audit_baskets(
    baskets: DataFrame, customers: DataFrame, segments: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Count the basket rows with each data quality problem that would distort mining; a row may have several."""
    per_invoice = baskets.groupBy("invoice_id").agg(F.count("*").alias("n"))
    per_customer = (
        baskets.groupBy(CUSTOMER_ID)
        .agg(F.count("*").alias("n"))
        .join(
            customers.selectExpr(CUSTOMER_ID, "true as known").distinct(),
            CUSTOMER_ID,
            "left",
        )
        .join(
            segments.selectExpr(CUSTOMER_ID, "true as labelled").distinct(),
            CUSTOMER_ID,
            "left",
        )
    )
    item_lists = with_goods(baskets).selectExpr(
        "goods as items", "array_size(goods) as length"
    )
    per_list = map_items(
        item_lists,
        materialize(build_category_lookup(mapping)),
        "category",
        "categories",
    )
    return (
        _count_problems(
            per_invoice,
            missing_invoice="sum(n) filter (where invoice_id is null)",
            repeated_invoice="sum(n - 1) filter (where invoice_id is not null)",
        )
        .union(
            _count_problems(
                per_customer,
                missing_customer="sum(n) filter (where customer_id is null)",
                unknown_customer="sum(n) filter (where customer_id is not null and known is null)",
                unlabelled_customer="sum(n) filter (where customer_id is not null and labelled is null)",
            )
        )
        .union(
            _count_problems(
                per_list,
                malformed_list="count_if(length is null)",
                empty_list="count_if(length = 0)",
                unmapped_item="count_if(size(categories) < length)",
            )
        )
    )


def _batch_hash_lookup(lookup: DataFrame, extra_keys: list[str], value: str) -> Column:
    """Look up items with a hash join per Arrow batch. A Spark map would need a linear scan for every item."""
    lookup_table = lookup.toArrow()

    @F.arrow_udf(ArrayType(lookup.schema[value].dataType))
    def look_up(*columns: pa.Array) -> pa.Array:
        items, *keys = columns
        basket_ids = items.value_parent_indices()
        exploded = pa.table(
            [basket_ids, items.flatten(), *(key.take(basket_ids) for key in keys)],
            ["_basket", "item", *extra_keys],
        )
        joined = exploded.join(
            lookup_table, [*extra_keys, "item"], join_type="inner", use_threads=False
        ).sort_by("_basket")
        return to_list_array(
            joined[value].combine_chunks(), joined["_basket"].to_numpy(), len(items)
        )

    return look_up("items", *extra_keys)


def _count_problems(df: DataFrame, **count_exprs: str) -> DataFrame:
    counts = df.selectExpr(
        *[f"coalesce({expr}, 0L) as {problem}" for problem, expr in count_exprs.items()]
    )
    stack_args = ", ".join(f"{text(problem)}, {problem}" for problem in count_exprs)
    return counts.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) as (problem, row_count)"
    )

"""Association rule mining: baskets that contain the antecedents tend to contain the consequents too."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.numbers import ratio_meets_threshold, precise_ratio, to_decimal
from aislewise.operators.itemsets import BasketIndex
from aislewise.operators.ranking import top_per_group
from aislewise.sources.storage import materialize, materialize_with_metric

# Every metric is a ratio of integers derived from four basket counts: baskets containing the antecedents (a), the
# consequents (c), both (s), and all baskets (n). Each entry is (numerator, denominator, value for a zero denominator).
RULE_METRICS = {
    "antecedent_support": ("a", "n", "null"),
    "consequent_support": ("c", "n", "null"),
    "support": ("s", "n", "null"),
    "confidence": ("s", "a", "null"),
    "lift": ("s * n", "a * c", "null"),
    "leverage": ("s * n - a * c", "n * n", "null"),
    "conviction": ("a * (n - c)", "n * (a - s)", "'inf'"),
    "zhangs_metric": ("s * n - a * c", "greatest(s * (n - a), a * (c - s))", "0"),
    "jaccard": ("s", "a + c - s", "null"),
    "certainty": ("s * n - a * c", "a * (n - c)", "0"),
    "kulczynski": ("s * (a + c)", "2 * a * c", "null"),
}
RULE_SIDES = ("antecedents", "consequents")
# For up to this many suffix items, enumerating every subset is cheaper than running further levels.
WHOLE_ENDINGS = 6


def validate_metric(measure: str) -> None:
    if measure not in RULE_METRICS:
        raise ValueError(
            f"Unknown measure {measure!r}; choose one of {', '.join(RULE_METRICS)}"
        )


def mine_rules(
    index: BasketIndex,
    min_support: float,
    measure: str,
    threshold: float,
    min_baskets: int = 1,
    max_length: int | None = None,
) -> DataFrame:
    """Mine the frequent itemsets of each basket group and derive association rules from them."""
    itemsets = index.frequent_itemsets(min_support, max_length, min_baskets)
    return derive_rules(itemsets, measure, threshold, [index.by] if index.by else [])


def derive_rules(
    itemsets: DataFrame, measure: str, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return every rule whose ``measure`` meets the threshold in exact arithmetic, with all ``RULE_METRICS``.

    Either side may contain multiple items, whereas MLlib only supports single-item consequents. Consequents are
    generated level by level (Agrawal and Srikant, 1994): a candidate is only extended with the last item of another
    that shares its prefix, and only while both can still produce a rule. A candidate group consists of that prefix
    (``stem``) and its suffix items (``endings``), all encoded as bitmasks of positions in the itemset.
    """
    validate_metric(measure)
    candidate_groups = itemsets.filter("size(itemset) > 1").selectExpr(
        *by,
        "itemset",
        "baskets as s",
        "total as n",
        "0L as stem",
        "transform(itemset, (item, place) -> shiftleft(1L, place)) as endings",
    )
    flags = {
        "is_rule": _meets_threshold(measure, threshold),
        "grows": ~F.col("whole") & _can_meet_threshold(measure, threshold),
    }
    levels = []
    while True:
        candidates = (
            _counted_splits(candidate_groups, itemsets, by)
            .withColumns(flags)
            .filter("is_rule or grows")
        )
        level, extendable_count = materialize_with_metric(
            candidates, F.count_if("grows")
        )
        levels.append(level)
        if not extendable_count:
            break
        candidate_groups = _next_candidate_groups(level.filter("grows"), by)
    metric_exprs = [
        f"coalesce(try_divide(double({numerator}), double({denominator})), double({fallback})) as {name}"
        for name, (numerator, denominator, fallback) in RULE_METRICS.items()
    ]
    return (
        reduce(DataFrame.union, levels)
        .filter("is_rule")
        .selectExpr(*by, *RULE_SIDES, *metric_exprs)
    )


def sort_by_lift(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort the rules by descending lift within each group."""
    return rules.orderBy(*by, F.desc("lift"), *RULE_SIDES)


def with_in_group_counts(rules: DataFrame, index: BasketIndex) -> DataFrame:
    """Add support counts for each rule's ``antecedent`` and for ``both`` sides, within its own group in ``index``."""
    counts = materialize(index.count(_rule_itemsets(rules)))
    return _with_support_counts(rules, counts, index.by)


def with_out_of_group_counts(rules: DataFrame, index: BasketIndex) -> DataFrame:
    """Add the same counts as ``with_in_group_counts``, computed over the baskets of all other groups."""
    counts = materialize(index.count(_rule_itemsets(rules)))
    out_of_group_counts = (
        _rule_itemsets(rules, index.by)
        .distinct()
        .join(
            counts.groupBy("itemset").agg(F.sum("baskets").alias("everywhere")),
            "itemset",
        )
        .join(counts, [index.by, "itemset"], "left")
        .selectExpr(index.by, "itemset", "everywhere - coalesce(baskets, 0) as baskets")
    )
    return _with_support_counts(rules, out_of_group_counts, index.by)


def meets_min_confidence(min_confidence: float) -> Column:
    """Return whether a rule's support counts meet ``min_confidence``; false if no basket contains the antecedents."""
    return (F.col("antecedent") > 0) & ratio_meets_threshold(
        to_decimal("both"), to_decimal("antecedent"), min_confidence
    )


def top_items_by_lift(index: BasketIndex, count: int, min_support: float) -> DataFrame:
    """Return each group's top ``count`` items by lift, relative to their support across all groups."""
    counts = index.item_counts()
    overall = counts.groupBy("item").agg(F.sum("baskets").alias("everywhere"))
    frequent = counts.filter(
        ratio_meets_threshold(to_decimal("baskets"), to_decimal("total"), min_support)
    ).join(overall, "item")
    # Within a group, lift is proportional to this ratio.
    order = [
        precise_ratio(F.col("baskets"), F.col("everywhere")).desc(),
        F.desc("baskets"),
        "item",
    ]
    return top_per_group(frequent, [index.by], order, count).selectExpr(
        index.by,
        "position",
        "item",
        "baskets",
        "baskets / total as support",
        f"baskets / total / (everywhere / {sum(index.totals.values())}L) as lift",
    )


def _counted_splits(
    families: DataFrame, itemsets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Expand candidate groups into antecedent/consequent splits with their support counts.

    Each prefix is extended with one suffix item at a time or, in small groups (``whole``), with every non-empty subset.
    """
    subsets = "aggregate(endings, array(0L), (sums, ending) -> concat(sums, transform(sums, sum -> sum + ending)))"
    splits = (
        families.selectExpr("*", f"size(endings) <= {WHOLE_ENDINGS} as whole")
        .selectExpr(
            "*", f"explode(if(whole, array_remove({subsets}, 0L), endings)) as added"
        )
        .selectExpr(
            "* except (endings)",
            "filter(itemset, (item, place) -> bit_get(stem + added, place) = 0) as antecedents",
            "filter(itemset, (item, place) -> bit_get(stem + added, place) = 1) as consequents",
        )
    )
    for side, count in zip(RULE_SIDES, "ac"):
        splits = splits.join(
            itemsets.selectExpr(*by, f"itemset as {side}", f"baskets as {count}"),
            [*by, side],
        )
    return splits.withColumns({count: to_decimal(count) for count in "sacn"})


def _next_candidate_groups(extendable_df: DataFrame, by: Sequence[str]) -> DataFrame:
    group_keys = [*by, "itemset", "s", "n"]
    return (
        extendable_df.groupBy(*group_keys, "stem")
        .agg(F.expr("sort_array(collect_list(added)) as endings"))
        .selectExpr(
            "*", "posexplode(slice(endings, 1, size(endings) - 1)) as (place, added)"
        )
        .selectExpr(
            *group_keys,
            "stem + added as stem",
            "slice(endings, place + 2, size(endings)) as endings",
        )
    )


def _meets_threshold(measure: str, threshold: float, count_col: str = "c") -> Column:
    """Return whether the metric meets the threshold, using ``count_col`` as the consequent support count."""
    numerator, denominator, fallback = (
        F.expr(re.sub(r"\bc\b", count_col, expr)) for expr in RULE_METRICS[measure]
    )
    fallback_passes = fallback.cast("double") >= threshold
    return F.when(denominator == 0, fallback_passes).otherwise(
        ratio_meets_threshold(numerator, denominator, threshold)
    )


def _can_meet_threshold(measure: str, threshold: float) -> Column:
    """Return whether the metric can still meet the threshold as more items move to the consequents.

    Moving an item never lowers antecedent support, and consequent support never drops below that of the full itemset.
    Apart from those two supports themselves, no metric increases with the support of either side, so evaluating it at
    the minimum consequent support gives an upper bound.
    """
    if measure == "antecedent_support":
        return F.lit(True)
    return _meets_threshold(
        measure, threshold, "c" if measure == "consequent_support" else "s"
    )


def _full_itemset() -> Column:
    return F.sort_array(F.concat(*RULE_SIDES))


def _rule_itemsets(rules: DataFrame, *keep: str) -> DataFrame:
    return rules.select(
        *keep, F.explode(F.array("antecedents", _full_itemset())).alias("itemset")
    )


def _with_support_counts(rules: DataFrame, counts: DataFrame, by: str) -> DataFrame:
    for itemset, name in (
        (F.col("antecedents"), "antecedent"),
        (_full_itemset(), "both"),
    ):
        joined = rules.withColumn("itemset", itemset).join(
            counts, [by, "itemset"], "left"
        )
        rules = joined.withColumn(name, F.coalesce("baskets", F.lit(0))).drop(
            "itemset", "baskets"
        )
    return rules

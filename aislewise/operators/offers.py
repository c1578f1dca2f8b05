"""Generate item recommendations from each segment's association rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import Lookup, lookup_join
from aislewise.operators.ranking import first_per_group, top_per_group
from aislewise.schema import CUSTOMER_ID

# Round lift to this many decimals when ranking, so ties are broken by item rather than by floating-point noise.
TIE_DECIMALS = 9


@dataclass(frozen=True)
class Recommender:
    """Recommend items using a lookup of the maximum lift per (segment, antecedents, suggested item)."""

    suggestions: Lookup
    by: str

    @classmethod
    def from_rules(cls, rules_df: DataFrame, segment_col: str) -> Recommender:
        suggestions_df = (
            rules_df.select(
                segment_col,
                "antecedents",
                F.explode("consequents").alias("item"),
                "lift",
            )
            .groupBy(segment_col, "antecedents", "item")
            .agg(F.max("lift").alias("lift"))
        )
        return cls(
            Lookup.stored(suggestions_df.withColumn("anchor", F.get("antecedents", 0))),
            segment_col,
        )

    def histories(self, baskets_df: DataFrame) -> DataFrame:
        """Return each customer's distinct purchased ``items``, limited to those in their segment's rules.

        Dropping the other items does not affect the offers, and bounds each history by the size of the rule set.
        """
        rule_items_df = self.suggestions.table.selectExpr(
            self.by, "explode(array_append(antecedents, item)) as item"
        )
        purchases_df = baskets_df.select(
            CUSTOMER_ID, self.by, F.explode("items").alias("item")
        )
        relevant_purchases_df = lookup_join(
            purchases_df, rule_items_df, [self.by, "item"], "left_semi"
        )
        return relevant_purchases_df.groupBy(CUSTOMER_ID, self.by).agg(
            F.collect_set("item").alias("items")
        )

    def offers(
        self, itemsets_df: DataFrame, key_cols: Sequence[str], count: int
    ) -> DataFrame:
        """Return the top ``count`` suggestions per key by lift, as ``(*key_cols, segment, item, lift, position)``."""
        candidates_df = (
            self._applicable(itemsets_df)
            .groupBy(*key_cols, self.by, "item")
            .agg(F.max("lift").alias("lift"))
        )
        return top_per_group(
            candidates_df, [*key_cols, self.by], [_order_by_lift(), "item"], count
        )

    def campaigns(self, itemsets_df: DataFrame, count: int) -> DataFrame:
        """Return each segment's top ``count`` items by ``audience``, the number of input rows a single rule applies to.

        Each item is returned with the antecedents that have the largest audience. Rules with lift <= 1 are excluded
        because their antecedents do not make a purchase of the item more likely.
        """
        eligible_df = self._applicable(itemsets_df).filter(
            F.round("lift", TIE_DECIMALS) > 1
        )
        audience_df = eligible_df.groupBy(self.by, "item", "antecedents", "lift").agg(
            F.count("*").alias("audience")
        )
        order_by = [F.desc("audience"), _order_by_lift(), "item", "antecedents"]
        return top_per_group(
            first_per_group(audience_df, [self.by, "item"], order_by),
            [self.by],
            order_by,
            count,
        )

    def _applicable(self, itemsets_df: DataFrame) -> DataFrame:
        """Join each row to suggestions where its ``items`` contain all antecedents but not the suggested item.

        The join key includes the first antecedent, so a row is only compared with suggestions anchored on its items.
        """
        joined_df = self.suggestions.join(
            itemsets_df.withColumn("anchor", F.explode("items")), [self.by, "anchor"]
        )
        return joined_df.filter(
            "not array_contains(items, item) and forall(antecedents, one -> array_contains(items, one))"
        )


def _order_by_lift() -> Column:
    return F.round("lift", TIE_DECIMALS).desc()

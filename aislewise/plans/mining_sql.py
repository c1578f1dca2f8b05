"""DuckDB reference queries for the basket mining jobs."""

from aislewise.plans import views_sql as views

ALL_BASKETS = f"""
    select row_number() over () as basket, 0 as segment, list_distinct(goods) as items from ({views.BASKETS})
"""
_CATEGORIES = "select product_name as item, min(category) as category from product_mapping group by all"
_MEETS_MIN_CONFIDENCE = "5 * both_count >= 3 * antecedent_count"


def itemsets(baskets_sql: str, one_in: int) -> str:
    """Build a recursive query for the itemsets with support of at least ``1 / one_in`` within each segment."""
    return f"""
        with recursive holdings as materialized (
            select * from (
                select segment, total, basket, unnest(items) as item
                from (select *, count(*) over (partition by segment) as total from ({baskets_sql}))
            ) qualify {one_in} * count(*) over (partition by segment, item) >= total
        ), grown as (
            select segment, total, [item] as itemset, list(basket) as holders from holdings group by all
            union all
            select segment, total, list_append(itemset, item), list(basket)
            from (select itemset, itemset[-1] as last_item, unnest(holders) as basket from grown)
            join holdings using (basket)
            where item > last_item
            group by segment, total, itemset, item having {one_in} * count(*) >= total
        )
        select segment, itemset, len(holders) as baskets, total from grown
    """


def _rules(baskets_sql: str, one_in: int) -> str:
    return f"""
        with itemsets as materialized ({itemsets(baskets_sql, one_in)}), splits as materialized (
            select *, list_filter(itemset, lambda item, i: (mask >> (i - 1)) & 1 = 1) as antecedents,
                   list_filter(itemset, lambda item, i: (mask >> (i - 1)) & 1 = 0) as consequents
            from (select *, unnest(range(1, (1::bigint << len(itemset)) - 1)) as mask from itemsets)
        )
        select whole.segment, antecedents, consequents,
               a.baskets / a.total as antecedent_support, c.baskets / c.total as consequent_support,
               whole.baskets / whole.total as support, whole.baskets / a.baskets as confidence,
               confidence / consequent_support as lift,
               whole.baskets as both_count, a.baskets as antecedent_count, c.baskets as consequent_count, whole.total
        from splits whole
        join itemsets a on a.segment = whole.segment and a.itemset = antecedents
        join itemsets c on c.segment = whole.segment and c.itemset = consequents
    """


def item_summary(parsed_sql: str, item_column: str) -> str:
    return f"""
        select {item_column}, count(distinct invoice_id) as invoice_count, count(distinct customer_id) as customer_count
        from (select invoice_id, customer_id, unnest(goods) as {item_column} from ({parsed_sql})) group by all
    """


ITEM_SUMMARY = item_summary(views.BASKETS, "list_of_goods")

PREPARED_BASKETS = f"""
    select invoice_id, customer_id, goods, len(goods)::int as items_count,
           len(list_distinct(goods))::int as distinct_items_count
    from ({views.BASKETS})
"""

SPARSE_MATRIX_ROWS = f"""
    with entries as materialized (
        select basket, segment, invoice_id, customer_id, unnest(list_append(items, null)) as item
        from ({views.SEGMENT_BASKETS})
    ), vocabulary as (
        select *, row_number() over (partition by segment order by item)::int - 1 as place
        from (select distinct segment, item from entries where item is not null)
    )
    select segment, invoice_id, customer_id,
           (select count(*) from vocabulary where vocabulary.segment = entries.segment)::int as width,
           list_sort(list_distinct(list(place))) as positions
    from entries left join vocabulary using (segment, item)
    group by basket, segment, invoice_id, customer_id
"""

FREQUENT_ITEMSETS = f"select itemset, baskets, baskets / total as support from ({itemsets(ALL_BASKETS, 5)})"

RULES_WITH_ALL_MEASURES = f"""
    select antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift,
           s - a * c as leverage,
           if(confidence = 1, 'inf'::double, (1 - c) / (1 - confidence)) as conviction,
           coalesce(leverage / nullif(greatest(s * (1 - a), a * (c - s)), 0), 0) as zhangs_metric,
           s / (a + c - s) as jaccard,
           if(c = 1, 0, (confidence - c) / (1 - c)) as certainty,
           (s / a + s / c) / 2 as kulczynski
    from (select *, support as s, antecedent_support as a, consequent_support as c from ({_rules(ALL_BASKETS, 5)}))
    where {_MEETS_MIN_CONFIDENCE}
"""

RARE_RULES_BY_LIFT = f"""
    select antecedents, consequents, support, confidence, lift from ({_rules(ALL_BASKETS, 100)})
    where both_count * total >= 2 * antecedent_count * consequent_count
"""

SEGMENT_RULES = f"""
    select segment, antecedents, consequents, antecedent_support, consequent_support, support, confidence, lift
    from ({_rules(views.SEGMENT_BASKETS, 5)}) where {_MEETS_MIN_CONFIDENCE}
"""

TOP_ITEMS_BY_LIFT = f"""
    select segment, row_number() over (partition by segment order by share desc, baskets desc, item)::int as position,
           item, baskets, baskets / total as support, share * everyone / total as lift
    from (
        select segment, item, total, everyone, count(*) as baskets,
               count(*) / sum(count(*)) over (partition by item) as share
        from (
            select segment, total, everyone, unnest(items) as item
            from (
                select *, count(*) over (partition by segment) as total, count(*) over () as everyone
                from ({views.SEGMENT_BASKETS})
            )
        ) group by segment, item, total, everyone
    )
    where 100 * baskets >= total qualify position <= 10
"""

CATEGORY_MIX = f"""
    select segment, category, count(*) as item_count,
           count(*) / sum(count(*)) over (partition by segment) as item_share,
           count(distinct basket) as baskets, count(distinct customer_id) as customers
    from (
        select segment, basket, customer_id, coalesce(category, 'unmapped') as category
        from (select *, unnest(items) as item from ({views.SEGMENT_BASKETS})) left join ({_CATEGORIES}) using (item)
    )
    group by segment, category
"""

_CATEGORY_BASKETS = f"""
    select basket, segment, list_distinct(list(category)) as items
    from (select basket, segment, unnest(list_append(items, null)) as item from ({views.SEGMENT_BASKETS}))
    left join ({_CATEGORIES}) using (item)
    group by basket, segment
"""

CATEGORY_RULES = f"""
    select segment, antecedents, consequents, support, confidence, lift
    from ({_rules(_CATEGORY_BASKETS, 5)}) where {_MEETS_MIN_CONFIDENCE}
"""


def _evidence(baskets_sql: str, segment_operator: str, prefix: str) -> str:
    return f"""
        select rules.segment, antecedents, consequents, confidence,
               count(items) as {prefix}_antecedent,
               count(*) filter (list_has_all(items, consequents)) as {prefix}_both,
               {prefix}_both / nullif({prefix}_antecedent, 0) as {prefix}_confidence
        from ({SEGMENT_RULES}) rules
        left join (select *, unnest(items) as item from ({baskets_sql})) tested on item = antecedents[1]
            and rules.segment {segment_operator} tested.segment and list_has_all(items, antecedents)
        group by rules.segment, antecedents, consequents, confidence
    """


RULE_CONTRAST = f"""
    select *, other_antecedent = 0 or 5 * other_both < 3 * other_antecedent as distinctive
    from ({_evidence(views.SEGMENT_BASKETS, "!=", "other")})
"""

_NEW_BASKETS = views.with_segment(
    "select distinct * from basket_feed anti join customer_basket using (invoice_id)"
)

RULES_ON_NEW_BASKETS = f"""
    select *, new_antecedent > 0 and 5 * new_both >= 3 * new_antecedent as holds
    from ({_evidence(_NEW_BASKETS, "=", "new")})
"""


def rank_offers(purchases_sql: str, keys: str) -> str:
    """Build a query that ranks recommended items by descending lift, partitioned by ``keys``."""
    return f"""
        select {keys}, row_number() over (partition by {keys} order by round(max(lift), 9) desc, item)::int as position,
               segment, item, max(lift) as lift
        from ({purchases_sql}) join (select *, unnest(consequents) as item from ({SEGMENT_RULES})) using (segment)
        where list_has_all(items, antecedents) and not list_contains(items, item)
        group by {keys}, segment, item
    """


_HISTORIES = f"""
    select customer_id, segment, list_distinct(flatten(list(items))) as items
    from ({views.SEGMENT_BASKETS}) group by all
"""

CUSTOMER_OFFERS = (
    f"select * from ({rank_offers(_HISTORIES, 'customer_id')}) where position <= 3"
)

CAMPAIGNS = f"""
    select segment,
           row_number() over (partition by segment order by audience desc, round(lift, 9) desc, item)::int as position,
           antecedents, item, lift, audience
    from (
        select segment, antecedents, item, max(lift) as lift, count(distinct customer_id) as audience
        from ({_HISTORIES}) join (select *, unnest(consequents) as item from ({SEGMENT_RULES})) using (segment)
        where list_has_all(items, antecedents) and not list_contains(items, item) and round(lift, 9) > 1
        group by segment, antecedents, item
        qualify 1 = row_number() over (
            partition by segment, item order by audience desc, round(max(lift), 9) desc, antecedents
        )
    )
    qualify position <= 3
"""

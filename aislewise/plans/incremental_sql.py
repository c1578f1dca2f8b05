"""DuckDB reference queries for the incremental jobs' results after the entire feed has been processed."""

from aislewise.plans import views_sql as views
from aislewise.plans.cleaning_sql import enrich, evaluate_rules
from aislewise.plans.mining_sql import rank_offers, item_summary

_INVOICES = "select distinct * from basket_feed"
_IS_LATE = "epoch_us(received_at) - epoch_us(issued_at) > 86400000000"
_HISTORY_AND_FEED = "from customer_basket union all select invoice_id, list_of_goods, customer_id from basket_feed"

CURRENT_CUSTOMERS = f"""
    select * from ({views.CUSTOMERS}) anti join customer_updates using (customer_id)
    union all by name ({views.LATEST_UPDATES})
"""

MERGED_BASKET_STATS = f"""
    select *, (
        select count(distinct invoice_id) from basket_feed anti join customer_basket using (customer_id, invoice_id)
        where customer_id = stats.customer_id
    ) as new_invoices
    from ({views.basket_stats(_HISTORY_AND_FEED)}) stats
"""

PREPARED_INVOICES = f"""
    select invoice_id, customer_id, issued_at, goods, len(goods)::int as items_count,
           len(list_distinct(goods))::int as distinct_items_count, {_IS_LATE} as late
    from ({views.parse_baskets(_INVOICES)}) where goods is not null
"""

FEED_ITEM_SUMMARY = item_summary(views.parse_baskets(_INVOICES), "item")

DAILY_SEGMENT_ACTIVITY = f"""
    select make_timestamp(epoch_us(issued_at))::date as sale_day, segment, count(*) as baskets,
           count(distinct customer_id) as customers, sum(len(goods))::bigint as item_count,
           count(*) filter ({_IS_LATE}) as late_baskets
    from ({views.with_segment(_INVOICES)}) group by all
"""

CHECKOUT_OFFERS = f"""
    select * exclude (position) from ({rank_offers(views.with_segment(_INVOICES), "invoice_id, customer_id")})
    where position = 1
"""

DAILY_VIOLATIONS = f"""
    select make_timestamp(epoch_us(changed_at))::date as change_day, inconsistency, count(*) as violations
    from ({evaluate_rules(enrich(views.UPDATES), "changed_at")}) where broken group by all
"""

CURRENT_SEGMENTS = views.NEAREST_SEGMENTS_OF_UPDATES

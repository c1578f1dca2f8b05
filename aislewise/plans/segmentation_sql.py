"""DuckDB reference queries for the segmentation jobs with deterministic results."""

from aislewise.plans import views_sql as views
from aislewise.plans.mining_sql import SEGMENT_RULES
from aislewise.plans.profiles_sql import BEHAVIOUR_COLUMNS

FINAL_SEGMENTS = f"""
    with cells as materialized (
        select customer_id, coalesce(map {{0: 2, 1: 0, 2: 1, 9: 8}}[segment], segment) as label, feature,
               coalesce(x, avg(x) over (partition by feature), 0) as x
        from ({views.unpivot(views.CUSTOMERS, ", ".join(BEHAVIOUR_COLUMNS))}) left join customer_segments using (customer_id)
    ), centres as (
        select label as segment, feature, avg(x) as centre from cells where label is not null group by all
    )
    select distinct customer_id, label as segment, false as assigned, null::double as distance
    from cells where label is not null
    union all (
        select customer_id, segment, true, sqrt(sum((x - centre) ** 2)) as distance
        from cells join centres using (feature) where label is null
        group by customer_id, segment
        qualify row_number() over (partition by customer_id order by distance, segment) = 1
    )
"""

SEGMENT_SUMMARY = f"""
    select segment, coalesce(individuals, 0) as individuals, total_spend, card_share, mean_complaints,
           coalesce(baskets, 0) as baskets, coalesce(rule_count, 0) as rule_count, top_lift
    from (select distinct segment from customer_segments)
    left join (
        select segment, count(*) as individuals, sum({views.TOTAL_SPEND}) as total_spend,
               avg((loyalty_card_number is not null)::int) as card_share, avg(number_complaints) as mean_complaints
        from ({views.LABELLED_CUSTOMERS}) group by segment
    ) using (segment)
    left join (select segment, count(*) as baskets from ({views.SEGMENT_BASKETS}) group by segment) using (segment)
    left join (
        select segment, count(*) as rule_count, max(lift) as top_lift from ({SEGMENT_RULES}) group by segment
    ) using (segment)
"""

"""DuckDB reference queries for the segment profile jobs."""

from aislewise.plans import views_sql as views
from aislewise.plans.clustering_sql import DISTANCES
from aislewise.schema import CUSTOMER_NUMERIC_COLUMNS, exclude_columns

BEHAVIOUR_COLUMNS = exclude_columns(
    CUSTOMER_NUMERIC_COLUMNS, "loyalty_card_number", "latitude", "longitude"
)

_VALUES = f"select segment, feature, x from ({views.unpivot(views.LABELLED_CUSTOMERS)})"

SEGMENT_SIZES = """
    select segment, count(*) as listed,
           count(*) filter (customer_id in (select customer_id from customer_info)) as known
    from customer_segments group by segment
"""

MEANS_MATRIX = f"""
    select feature, list(segment order by segment) as segments, list(mean order by segment) as means
    from (select segment, feature, avg(x) as mean from ({_VALUES}) group by all)
    group by feature
"""

MEANS_WITH_OVERALL = f"""
    select coalesce(v.segment::varchar, 'Database Average') as segment, feature as variable,
           count(x) as n, avg(x) as value
    from ({_VALUES}) v group by feature, rollup (v.segment)
"""

PROFILE_SERIES = f"""
    select segment, list_position({BEHAVIOUR_COLUMNS}, feature) as position, feature as variable, avg(scaled) as value
    from (
        select *, {views.min_max_scale("x", "(partition by feature)")} as scaled
        from ({views.unpivot(views.CUSTOMERS, ", ".join(BEHAVIOUR_COLUMNS))})
    ) join customer_segments using (customer_id)
    group by all
"""

BOX_STATISTICS = views.box_statistics(_VALUES, "segment, feature")

SPEND_SHARES = f"""
    select *, spend_pct / individuals_pct as ratio
    from (
        select *, 100 * individuals / sum(individuals) over () as individuals_pct,
               100 * total_spend / nullif(sum(total_spend) over (), 0) as spend_pct
        from (
            select segment, count(*) as individuals, sum({views.TOTAL_SPEND}) as total_spend
            from ({views.LABELLED_CUSTOMERS}) group by segment
        )
    )
"""

SILHOUETTES = f"""
    with means as (
        select d.customer_id, own.segment, other.segment as other_segment, avg(distance) as mean
        from ({DISTANCES}) d
        join customer_segments own on own.customer_id = d.customer_id
        join customer_segments other on other.customer_id = neighbour_id
        where d.customer_id != neighbour_id group by all
    ), scores as (
        select customer_id, segment, coalesce((b - a) / nullif(greatest(a, b), 0), 0) as silhouette
        from (
            select customer_id, segment, min(mean) filter (segment = other_segment) as a,
                   min(mean) filter (segment != other_segment) as b
            from means group by all
        ) where b is not null
    )
    select *, row_number() over (partition by segment order by round(silhouette, 12), customer_id) as position,
           avg(silhouette) over () as overall_mean
    from scores
"""

MIGRATION = f"""
    select listed.segment as from_segment, scored.segment as to_segment, count(*) as customers,
           count(*) / sum(count(*)) over (partition by listed.segment) as share
    from customer_segments listed join ({views.NEAREST_SEGMENTS_OF_UPDATES}) scored using (customer_id)
    group by listed.segment, scored.segment
"""

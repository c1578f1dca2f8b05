"""DuckDB reference queries for the clustering jobs that have a unique correct result."""

from aislewise.plans import views_sql as views

DISTANCES = f"""
    with points as materialized ({views.SPENDING_POINTS})
    select a.customer_id, b.customer_id as neighbour_id, list_distance(a.point, b.point) as distance
    from points a, points b
"""

NEAREST_NEIGHBOURS = f"""
    select customer_id,
           row_number() over (partition by customer_id order by round(distance, 9), neighbour_id)::int as position,
           neighbour_id, distance
    from ({DISTANCES}) where customer_id != neighbour_id
    qualify position <= 10
"""

RADIUS_PROFILE = f"""
    select unnest([0.25, 0.5, 0.75, 0.9, 0.95, 0.99])::double as core_share,
           unnest(quantile_cont(radius, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99])) as eps
    from (select min(distance, 5)[5] as radius from ({DISTANCES}) group by customer_id)
"""

DENSITY_OUTLIERS = f"""
    with near as materialized (select * from ({DISTANCES}) where distance <= 0.12)
    select customer_id,
           not bool_or(neighbour_id in (select customer_id from near group by customer_id having count(*) >= 5))
               as excluded
    from near group by customer_id
"""

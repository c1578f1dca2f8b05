"""DuckDB reference queries for the exploration jobs."""

from aislewise.plans import views_sql as views
from aislewise.schema import BASKET_SCHEMA, CUSTOMER_NUMERIC_COLUMNS, CUSTOMER_SCHEMA

_DISCRETE_COLUMNS = (
    "kids_home, teens_home, number_complaints, distinct_stores_visited, typical_hour"
)
_VALUES = f"select row_no, feature, x from ({views.unpivot(views.CUSTOMER_ROWS)})"
_CONTINUOUS_VALUES = f"select * from ({_VALUES}) where not list_contains(string_split('{_DISCRETE_COLUMNS}', ', '), feature)"

TABLE_OVERVIEW = " union all ".join(
    f"""select '{table}' as table_name, '{field.name}' as column_name, {position} as position,
               '{field.dataType.simpleString()}' as data_type, count(*) as row_count, {len(schema)} as column_count,
               count(*) filter ({field.name} is null or typeof({field.name}) = 'DOUBLE'
                                and isnan(try_cast({field.name} as double))) as missing
        from {table}"""
    for table, schema in (
        ("customer_info", CUSTOMER_SCHEMA),
        ("customer_basket", BASKET_SCHEMA),
    )
    for position, field in enumerate(schema, start=1)
)

NUMERIC_SUMMARY = f"""
    select feature, count(x) as n, avg(x) as mean, stddev_samp(x) as std, min(x) as min_value,
           quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as median, quantile_cont(x, 0.75) as q3,
           max(x) as max_value
    from ({_VALUES}) group by feature
"""

BOX_STATISTICS = f"select * exclude (mean) from ({views.box_statistics(_CONTINUOUS_VALUES, 'feature')})"

HISTOGRAMS = f"""
    select feature, bin, lo + (bin - 1) * ((hi - lo) / 30) as bin_start, (hi - lo) / 30 as bin_width, count(*) as n
    from (
        select *, case when hi = lo then 1 when x = hi then 30 else 1 + floor(30 * (x - lo) / (hi - lo))::int end as bin
        from (
            select *, min(x) over (partition by feature) as lo, max(x) over (partition by feature) as hi
            from ({_CONTINUOUS_VALUES}) where x is not null
        )
    )
    group by all
"""

VALUE_FREQUENCIES = f"""
    with customers as (
        select * replace (has_loyalty_card::double as has_loyalty_card)
        from ({views.with_demographics(views.CUSTOMER_ROWS)})
    ), cells as (
        select 'education_level' as feature, education_level as text_value, null::double as number_value from customers
        union all
        select feature, null, x
        from ({views.unpivot("from customers", f"{_DISCRETE_COLUMNS}, has_loyalty_card, customer_lifetime")})
    )
    select feature,
           row_number() over (partition by feature order by count(*) desc, text_value, number_value)::int as position,
           text_value, number_value, count(*) as n
    from cells where text_value is not null or number_value is not null
    group by feature, text_value, number_value
"""

CORRELATIONS = f"""
    with cells as (select *, list_position({list(CUSTOMER_NUMERIC_COLUMNS)}, feature) as place from ({_VALUES}))
    select a.feature as feature_a, b.feature as feature_b, count(a.x + b.x) as n,
           if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), null) as r
    from cells a join cells b on a.row_no = b.row_no and a.place > b.place
    group by all
"""

MAP_CELLS = f"""
    with placed as (
        select floor(latitude * 64)::int as lat_cell, floor(longitude * 64)::int as lon_cell, *
        from ({views.CUSTOMERS}) left join customer_segments using (customer_id)
        where abs(latitude) <= 90 and abs(longitude) <= 180
    )
    select lat_cell, lon_cell, count(*) as customers, avg(latitude) as mean_latitude, avg(longitude) as mean_longitude,
           first(segment order by alike desc, segment) as top_segment
    from (select *, count(segment) over (partition by lat_cell, lon_cell, segment) as alike from placed)
    group by all
"""

BASKET_AUDIT = f"""
    unpivot (
        select count(*) filter (invoice_id is null) as missing_invoice,
               count(*) filter (customer_id is null) as missing_customer,
               count(invoice_id) - count(distinct invoice_id) as repeated_invoice,
               count(customer_id) - count(*) filter (customer_id in (select customer_id from customer_info))
                   as unknown_customer,
               count(customer_id) - count(*) filter (customer_id in (select customer_id from customer_segments))
                   as unlabelled_customer,
               count(*) filter (goods is null) as malformed_list,
               count(*) filter (len(goods) = 0) as empty_list,
               count(*) filter (not list_has_all(
                   (select coalesce(list(product_name), []) from product_mapping where category is not null), goods
               )) as unmapped_item
        from ({views.parse_baskets("from customer_basket")})
    ) on columns(*) into name problem value row_count
"""

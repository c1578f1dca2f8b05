"""DuckDB SQL definitions of the shared views.

Each ``*_sql`` module defines reference queries for the corresponding jobs, written for clarity rather than scale. The
tests run both implementations and compare the results.
"""

from aislewise.schema import CUSTOMER_NUMERIC_COLUMNS, SPEND_COLUMNS

NUMERIC_COLUMNS_SQL = ", ".join(CUSTOMER_NUMERIC_COLUMNS)
FINITE_PROJECTION = (
    "* replace ("
    + ", ".join(
        f"if(isfinite({name}), {name}, null) as {name}"
        for name in CUSTOMER_NUMERIC_COLUMNS
    )
    + ")"
)
TOTAL_SPEND = " + ".join(f"coalesce({name}, 0)" for name in SPEND_COLUMNS)

CUSTOMER_ROWS = f"select {FINITE_PROJECTION} from customer_info"

CUSTOMERS = f"""
    select * exclude (row_no) from ({CUSTOMER_ROWS})
    where row_no in (select min(row_no) from customer_info where customer_id is not null group by customer_id)
"""

LABELLED_CUSTOMERS = (
    f"select * from ({CUSTOMERS}) join customer_segments using (customer_id)"
)

_ITEM_PATTERN = r"""('([^'\\]|\\.)*'|"([^"\\]|\\.)*")"""


def unpivot(source_sql: str, columns: str = NUMERIC_COLUMNS_SQL) -> str:
    """Build a query that unpivots ``columns`` into (``feature``, ``x``) rows, including nulls."""
    return f"select * from ({source_sql}) unpivot include nulls (x for feature in ({columns}))"


def min_max_scale(expr: str, window: str = "()") -> str:
    """Build a SQL expression that min-max scales ``expr`` over a window."""
    min_expr = f"min({expr}) over {window}"
    max_expr = f"max({expr}) over {window}"
    return f"({expr} - {min_expr}) / coalesce(nullif({max_expr} - {min_expr}, 0), 1)"


def parse_baskets(source_sql: str) -> str:
    """Build a query that parses each basket's item list into ``goods``, which is null for malformed lists."""
    return rf"""
        select *, case when regexp_full_match(list_of_goods, $$ *\[ *({_ITEM_PATTERN}( *, *{_ITEM_PATTERN})*)? *\] *$$, 's') then
            list_transform(
                regexp_extract_all(list_of_goods, $${_ITEM_PATTERN}$$, 0, 's'),
                lambda item: if(
                    contains(item, '\'),
                    regexp_replace(item[2:-2], '\\([\\' || item[1] || '])', '\1', 'g'),
                    item[2:-2]))
        end as goods
        from ({source_sql})
    """


def with_segment(source_sql: str) -> str:
    """Build a query for the valid baskets of labelled customers, with a row number and distinct ``items``."""
    return f"""
        select row_number() over () as basket, *, list_distinct(goods) as items
        from ({parse_baskets(source_sql)}) join customer_segments using (customer_id)
        where goods is not null
    """


def basket_stats(source_sql: str) -> str:
    return f"""
        select customer_id,
               nullif(count(distinct invoice_id), 0) as distinct_invoice_sum,
               if(count(invoice_id) > 0, len(list_distinct(flatten(list(coalesce(goods, []))))), null)
                   as distinct_products_sum
        from ({parse_baskets(source_sql)})
        where customer_id is not null
        group by customer_id
    """


def with_demographics(source_sql: str) -> str:
    return rf"""
        select * exclude (born) replace (
                   regexp_replace(regexp_replace(customer_name, '^[^.]*\.', ''),
                                  '^[\s\v\x{{85}}\pZ]+|[\s\v\x{{85}}\pZ]+$', '', 'g') as customer_name),
               if(contains(customer_name, '.'), split_part(customer_name, '.', 1), null) as education_level,
               floor((date '2023-06-09' - born) / 365.25::double)::int as age,
               month(born)::int as birth_month, day(born)::int as birth_day, year(born)::int as birth_year,
               (loyalty_card_number is not null)::int as has_loyalty_card,
               if(loyalty_card_number is not null, 2025 - year_first_transaction, null) as customer_lifetime
        from (
            select *, case
                when regexp_full_match(
                    customer_birthdate, '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{{4}} \d\d:\d\d [AP]M')
                then try_strptime(customer_birthdate, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M %p'])::date
            end as born
            from ({source_sql})
        )
    """


def box_statistics(values_sql: str, keys: str) -> str:
    """Build a query for the box plot statistics of ``x``, grouped by ``keys``."""
    return f"""
        select {keys}, count(x) as n, avg(x) as mean, q1, median, q3,
               min(x) filter (inside) as lower_whisker, max(x) filter (inside) as upper_whisker,
               count(*) filter (not inside) as outliers
        from (
            select *, x between q1 - 1.5 * (q3 - q1) and q3 + 1.5 * (q3 - q1) as inside
            from ({values_sql}) join (
                select {keys},
                       quantile_cont(x, 0.25) as q1, quantile_cont(x, 0.5) as median, quantile_cont(x, 0.75) as q3
                from ({values_sql}) group by all
            ) using ({keys})
        )
        group by all
    """


def spending_points(source_sql: str) -> str:
    """Build a query that adds the spend vector ``point``, min-max scaled using the bounds from ``CUSTOMERS``."""
    spend_exprs = [f"coalesce(abs({name}), 0)" for name in SPEND_COLUMNS]
    return f"""
        select *, list_transform([{", ".join(spend_exprs)}], lambda x, i: (x - lo[i]) / if(hi[i] = lo[i], 1, hi[i] - lo[i]))
                      as point
        from ({source_sql}), (
            select [{", ".join(f"min({x})" for x in spend_exprs)}] as lo, [{", ".join(f"max({x})" for x in spend_exprs)}] as hi
            from ({CUSTOMERS})
        )
    """


BASKETS = (
    f"select * from ({parse_baskets('from customer_basket')}) where goods is not null"
)
SEGMENT_BASKETS = with_segment("from customer_basket")
SPENDING_POINTS = f"select customer_id, point from ({spending_points(CUSTOMERS)})"

UPDATES = f"select {FINITE_PROJECTION} from customer_updates"

LATEST_UPDATES = f"""
    select * from ({UPDATES}) where customer_id is not null
    qualify row_number() over (partition by customer_id order by changed_at desc, update_id desc) = 1
"""

NEAREST_SEGMENTS_OF_UPDATES = f"""
    select customer_id, update_id, segment, list_distance(point, centre) as distance
    from ({spending_points(LATEST_UPDATES)}), (
        select segment, [{", ".join(f"avg(point[{i + 1}])" for i in range(len(SPEND_COLUMNS)))}] as centre
        from ({SPENDING_POINTS}) join customer_segments using (customer_id)
        group by segment
    )
    qualify row_number() over (partition by customer_id order by distance, segment) = 1
"""

"""DuckDB reference queries for the cleaning jobs."""

from aislewise.operators.features import FEATURES
from aislewise.operators.quality import CAPS
from aislewise.plans import views_sql as views
from aislewise.schema import CUSTOMER_NUMERIC_COLUMNS, SPEND_COLUMNS

_NON_NEGATIVE_COLUMNS = (
    "kids_home",
    "teens_home",
    "number_complaints",
    "distinct_stores_visited",
)
_ABS_VALUE_COLUMNS = (
    "kids_home",
    "teens_home",
    "distinct_stores_visited",
    *SPEND_COLUMNS,
)
_CAP_VIOLATIONS_EXPR = f"""
    list_sort(list_distinct([{", ".join(f"if({name} > {cap}, '{name}', null)" for name, cap in CAPS.items())}]))
"""


def enrich(table: str) -> str:
    return f"""
        select * exclude (customer_name, customer_birthdate, loyalty_card_number, year_first_transaction,
                          has_loyalty_card, customer_lifetime),
               has_loyalty_card, customer_lifetime
        from ({views.with_demographics(table)})
        left join ({views.basket_stats("from customer_basket")}) using (customer_id)
    """


def evaluate_rules(table: str, id_columns: str) -> str:
    """Build a query with one row per input row and data-quality rule, where ``broken`` flags a violation."""
    return f"""
        select * from (
            select {id_columns},
                   {", ".join(f'{name} < 0 as "Negative {name}"' for name in _NON_NEGATIVE_COLUMNS)},
                   {", ".join(f'{name} < 0 as "Negative value in {name}"' for name in SPEND_COLUMNS)},
                   customer_lifetime < 0 as "customer_lifetime < 0",
                   lifetime_total_distinct_products <= 0 or lifetime_total_distinct_products < distinct_products_sum
                       as "Problem with lifetime_total_distinct_products",
                   percentage_of_products_bought_promotion not between 0 and 1
                       as "Percentage of products bought promotion < 0 or > 1",
                   age - customer_lifetime < 18 as "Age at first transaction < 18"
            from ({table})
        ) unpivot include nulls (broken for inconsistency in (columns(* exclude ({id_columns}))))
    """


DUPLICATE_COUNT = """
    select coalesce(sum(n), 0)::bigint as row_count, count(*) as id_groups,
           coalesce(sum(n - 1), 0)::bigint as duplicate_rows, count(*) filter (n > 1) as repeated_ids
    from (select count(*) as n from customer_info group by customer_id)
"""

DEDUPLICATED_CUSTOMERS = "select * from customer_info where row_no in (select min(row_no) from customer_info group by customer_id)"

DEMOGRAPHICS = f"""
    select row_no, customer_id, education_level, customer_name, age, birth_month, birth_day, birth_year,
           has_loyalty_card, customer_lifetime
    from ({views.with_demographics(views.CUSTOMER_ROWS)})
"""

BASKET_STATS = views.basket_stats("from customer_basket")

ENRICHED_CUSTOMERS = enrich(views.CUSTOMER_ROWS)

REPAIRED_CUSTOMERS = f"""
    select * exclude (row_no) replace (
        {", ".join(f"abs({name}) as {name}" for name in _ABS_VALUE_COLUMNS)},
        (number_complaints + abs(number_complaints)) / 2 as number_complaints,
        if(percentage_of_products_bought_promotion is null, null,
           least(greatest(percentage_of_products_bought_promotion, 0), 1)) as percentage_of_products_bought_promotion,
        case when customer_lifetime < 0 then 0 when age - customer_lifetime < 18 then 0
             else customer_lifetime end as customer_lifetime,
        case when distinct_products_sum > lifetime_total_distinct_products then distinct_products_sum
             when lifetime_total_distinct_products = 0 then 1
             else abs(lifetime_total_distinct_products) end as lifetime_total_distinct_products
    )
    from ({ENRICHED_CUSTOMERS})
    where customer_id is not null and row_no in (select row_no from ({DEDUPLICATED_CUSTOMERS}))
"""

INCONSISTENT_ROWS = f"""
    select row_no, inconsistency, customer_id from ({evaluate_rules(ENRICHED_CUSTOMERS, "row_no, customer_id")}) where broken
"""

INCONSISTENCY_COUNTS = f"""
    select * from (
        select inconsistency, count(*) filter (broken) as violations
        from ({evaluate_rules(ENRICHED_CUSTOMERS, "customer_id")}) group by all
    ) join (
        select inconsistency, count(*) filter (broken) as after_repair
        from ({evaluate_rules(REPAIRED_CUSTOMERS, "customer_id")}) group by all
    ) using (inconsistency)
"""

CAP_VIOLATIONS = f"""
    select row_no, customer_id, len({_CAP_VIOLATIONS_EXPR}) > 0 as removed, {_CAP_VIOLATIONS_EXPR} as broken_caps
    from ({views.with_demographics(views.CUSTOMER_ROWS)})
"""

ROW_LOSS = f"""
    with sizes as (
        select [
            (select count(*) from customer_info),
            (select count(*) from ({DEDUPLICATED_CUSTOMERS})),
            (select count(distinct customer_id) from customer_info),
            (select count(*) from ({REPAIRED_CUSTOMERS}) where len({_CAP_VIOLATIONS_EXPR}) = 0)
        ] as n
    ), stages as (
        select stage, n[a] as rows_before, n[b] as rows_after,
               10000 * (n[a] - n[b]) // nullif(n[a], 0) as whole, 10000 * (n[a] - n[b]) % nullif(n[a], 0) as rest
        from sizes, (values ('duplicates', 1, 2), ('missing_id', 2, 3), ('caps', 3, 4), ('total', 1, 4)) s(stage, a, b)
    )
    select stage, rows_before, rows_after, (whole + (2 * rest + whole % 2 > rows_before)::int) / 100 as removed_pct
    from stages
"""

FEATURE_TABLE = f"""
    select customer_id, {", ".join(f"{name}::double as {name}" for name in FEATURES)}
    from (
        select * replace (
                   if(kids_home is null and (teens_home > 0 or teens_home is null), 0, kids_home) as kids_home,
                   if(teens_home is null and (kids_home > 0 or kids_home is null), 0, teens_home) as teens_home),
               case when age >= 59 then 4 when age >= 44 then 6 when age >= 30 then 9 when age <= 29 then 12
                    else map {{'4th': 4, '6th': 6, '9th': 9, 'Hs': 12,
                               'Bsc': 15, 'Msc': 17, 'Phd': 20}}[education_level]
               end as education_years,
               map {{'male': 0, 'female': 1}}[customer_gender] as gender
        from ({REPAIRED_CUSTOMERS})
    )
"""

REDUNDANT_FEATURES = f"""
    with cells as materialized (
        select *, list_position({list(FEATURES)}, feature) as place
        from ({views.unpivot(FEATURE_TABLE, ", ".join(FEATURES))})
    ), closest as (
        select a.feature, b.feature as closest_feature, corr(a.x, b.x) as r
        from cells a join cells b on a.customer_id = b.customer_id and a.place > b.place
        group by a.feature, b.feature, b.place having isfinite(r)
        qualify row_number() over (partition by a.feature order by abs(r) desc, b.place) = 1
    )
    select *, coalesce(abs(r) >= 0.9, false) as dropped
    from (select unnest({list(FEATURES)}) as feature) left join closest using (feature)
"""

SCALED_CUSTOMERS = f"""
    select customer_id, {", ".join(f"{views.min_max_scale(name)} as {name}" for name in CUSTOMER_NUMERIC_COLUMNS)}
    from ({views.CUSTOMERS})
"""

RESTORED_SPEND = f"""
    select customer_id, {", ".join(f"round({name}, 4) as {name}" for name in SPEND_COLUMNS)} from ({views.CUSTOMERS})
"""

IMPUTED_VALUES = f"""
    with cells as materialized (
        select customer_id, feature, x, {views.min_max_scale("x", "(partition by feature)")} as scaled,
               avg(x) over (partition by feature) as column_mean
        from ({views.unpivot(views.CUSTOMERS)}) where feature != 'loyalty_card_number'
    ), points as materialized (
        select customer_id, list(scaled order by feature) as point, count(x) < count(*) as has_gap
        from cells group by customer_id
    ), pairs as materialized (
        select a.customer_id, b.customer_id as donor,
               round(sqrt(list_avg(list_transform(list_zip(a.point, b.point), lambda two: (two[1] - two[2]) ** 2))), 9)
                   as distance
        from points a, points b where a.has_gap
    ), donated as (
        select gap.customer_id, gap.feature, known.x as given
        from cells gap
        join pairs using (customer_id)
        join cells known on known.customer_id = donor and known.feature = gap.feature
        where gap.x is null and known.x is not null and distance is not null
        qualify row_number() over (partition by gap.customer_id, gap.feature order by distance, donor) <= 5
    )
    select customer_id, feature, count(given)::int as donors, coalesce(avg(given), min(column_mean)) as value
    from cells left join donated using (customer_id, feature)
    where x is null group by all
"""

"""DuckDB reference queries for the file ingestion and export jobs."""

from aislewise.schema import CUSTOMER_NUMERIC_COLUMNS, CUSTOMER_STRING_COLUMNS

_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"
_INTEGER_PATTERN = r"'[+-]?\d+'"
_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
_FIELD_PATTERN = '("([^"]|"")*"|[^,"][^,]*|)'


def _records(table: str) -> str:
    """Build a query that parses CSV lines into ``fields`` and header ``names``, dropping any index column.

    Lines whose field count differs from the header's are excluded.
    """
    return f"""
        with split as (
            select *, case when regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') then list_transform(
                regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                lambda raw: if(raw like '"%', replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)
            ) end as cells
            from {table} where file_name like '%.csv'
        ), headers as (
            select file_name, arg_min(cells, line_id) as header, 1 + (header[1] in ('', 'Unnamed: 0'))::int as start
            from split group by file_name
        )
        select file_name, header[start:] as names, cells = header as is_header,
               list_transform(cells[start:], lambda cell: if(cell in {_NULL_TOKENS}, null, cell)) as fields
        from split join headers using (file_name)
        where line_text != '' and len(cells) = len(header)
    """


def _field_matches(position: int, pattern: str) -> str:
    return f"coalesce(regexp_full_match(fields[{position}], {pattern}), true)"


LOADED_CUSTOMERS = f"""
    select file_name, try_cast(fields[1] as bigint) as customer_id,
           {", ".join(f"fields[{position}] as {name}" for position, name in enumerate(CUSTOMER_STRING_COLUMNS, 2))},
           {", ".join(f"try_cast(fields[{position}] as double) as {name}" for position, name in enumerate(CUSTOMER_NUMERIC_COLUMNS, 5))}
    from ({_records("customer_csv")})
    where {_field_matches(1, _INTEGER_PATTERN)} and {" and ".join(_field_matches(position, _DECIMAL_PATTERN) for position in range(5, 26))}
"""

LOADED_BASKETS = f"""
    select file_name, try_cast(fields[1] as bigint) as invoice_id, fields[2] as list_of_goods,
           try_cast(fields[3] as bigint) as customer_id
    from ({_records("basket_csv")})
    where {_field_matches(1, _INTEGER_PATTERN)} and {_field_matches(3, _INTEGER_PATTERN)}
"""

COLUMN_TYPES = f"""
    select file_name, column_name,
           case when texts > 0 then 'string'
                when integers > 0 and decimals = 0 and missing = 0 then 'bigint'
                else 'double' end as data_type,
           missing, integers, decimals, texts
    from (
        select file_name, column_name,
               count(*) filter (not is_header and field is null) as missing,
               count(*) filter (not is_header and regexp_full_match(field, {_INTEGER_PATTERN})) as integers,
               count(*) filter (not is_header and regexp_full_match(field, {_DECIMAL_PATTERN})) - integers as decimals,
               count(*) filter (not is_header and not regexp_full_match(field, {_DECIMAL_PATTERN})) as texts
        from (
            select file_name, is_header, unnest(names) as column_name, unnest(fields) as field
            from ({_records("customer_csv")})
        )
        group by file_name, column_name
    )
"""

EXPORTED_CUSTOMERS = f"""
    select customer_id,
           {", ".join(f"nullif({name}, '') as {name}" for name in CUSTOMER_STRING_COLUMNS)},
           {", ".join(f"if(isnan({name}), null, {name}) as {name}" for name in CUSTOMER_NUMERIC_COLUMNS)}
    from customer_info
"""

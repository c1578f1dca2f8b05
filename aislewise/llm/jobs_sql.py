"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

ARCHIVED_PAGES = """
    with payloads as (
        select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest
        from pages
    ),
    ranked as (
        select *,
               payload_bytes >= 100 and row_number() over equal_payloads > 1 as is_revisit,
               first_value(page_id) over equal_payloads as original
        from payloads
        window equal_payloads as (partition by payload_digest order by page_id nulls last)
    )
    select page_id, payload_bytes, payload_digest,
           if(is_revisit, 'revisit', 'response') as record_type,
           if(is_revisit, original, null) as refers_to,
           null::varchar as problem
    from ranked
"""

WORDS_LEFT_AFTER_REPEATS = r"""
    with texts as materialized (
        select row_number() over () as line, doc_id,
               regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words
        from documents
    ),
    placed as (select line, unnest(words) as word, unnest(range(len(words))) as place, len(words) as total from texts),
    windows as (
        select *, if(place + 35 <= total, string_agg(word, ' ') over ahead, null) as phrase
        from placed
        window ahead as (partition by line order by place rows between current row and 34 following)
    ),
    counted as (select line, place, word, count(phrase) over (partition by phrase) > 1 as recurs from windows),
    covered as (
        select *, bool_or(recurs) over (partition by line order by place rows 34 preceding) as removed from counted
    ),
    totals as (
        select line, count(*) filter (removed) as n_removed,
               string_agg(word, ' ' order by place) filter (not removed) as kept
        from covered
        group by line
    )
    select doc_id, len(words) as n_words, coalesce(n_removed, 0) as n_removed, sha256(coalesce(kept, '')) as kept_sha256
    from texts left join totals using (line)
"""

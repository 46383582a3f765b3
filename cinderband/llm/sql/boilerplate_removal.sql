-- Each document without the lines that over 1% of its source's documents hold, and at least 3.
with lines as (
    select doc_id, source, place, line, trim(line, e' \t\r\f' || chr(11)) as trimmed
    from (
        select doc_id, source, unnest(parts) as line, generate_subscripts(parts, 1) as place
        from (select doc_id, source, string_split(text, chr(10)) as parts from documents)
    )
),
sites as (
    select source, count(*) as pages from documents group by source
),
judged as (
    select
        lines.*,
        count(distinct doc_id) over (partition by lines.source, trimmed) as holders,
        trimmed <> '' and holders >= 3 and holders / pages > 0.01 as removed
    from lines
    join sites on lines.source is not distinct from sites.source
)
select
    doc_id,
    documents.source,
    count(line)::int as n_lines,
    count(line) filter (removed)::int as n_lines_removed,
    if(
        count(line) > 0,
        coalesce(string_agg(line, chr(10) order by place) filter (not removed), ''),
        null
    ) as text
from documents
left join judged using (doc_id)
group by doc_id, documents.source

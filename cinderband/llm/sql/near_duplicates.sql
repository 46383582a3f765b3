-- Classes of documents at 85% similarity of three-word shingles, from all pairs that share one.
with recursive words as (
    select
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) as words
    from documents
),
shingles as (
    select distinct
        doc_id,
        unnest([
            concat_ws(' ', words[i], words[i + 1], words[i + 2])
            for i in generate_series(1, greatest(len(words) - 2, 1))
        ]) as shingle
    from words
    where len(words) > 0
),
sizes as (
    select doc_id, count(shingle) as n_shingles
    from documents
    left join shingles using (doc_id)
    group by doc_id
),
links as (
    select a, b
    from (
        select x.doc_id as a, y.doc_id as b, count(*) as shared
        from shingles x
        join shingles y using (shingle)
        group by all
    )
    join sizes x on x.doc_id = a
    join sizes y on y.doc_id = b
    where 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
),
reached as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, b from reached join links on a = other
)
select doc_id, n_shingles, min(other) as component_id, doc_id = min(other) as kept
from sizes
join reached using (doc_id)
group by doc_id, n_shingles

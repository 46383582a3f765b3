with exposed as (
    select sum(columns('^(persons|age_.*)_exposed$')) as "\1" from {{zones_100m}}
), everyone as (
    select sum(columns('^(persons|age_.*)$')) as "\1" from {{ingest_blocks_and_census}}
)
select band, round(1000 * near.n / nullif(near.persons, 0)) / 10 as pct_exposed,
       round(1000 * whole.n / nullif(whole.persons, 0)) / 10 as pct_nsw
from (from exposed unpivot include nulls (n for band in (columns('^age_')))) near
join (from everyone unpivot include nulls (n for band in (columns('^age_')))) whole using (band)

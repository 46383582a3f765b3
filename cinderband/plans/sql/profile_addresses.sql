with addresses as materialized {{ingest_addresses}}, counted as (
    select 'level' as section, geocoded_level::varchar as item, count(*) as n
    from addresses group by all
    union all (
        select 'geocode_type', geocode_type, count(*) from addresses group by all
        order by 3 desc, 2 nulls last limit 8)
    union all select 'totals', 'addresses', count(*) from addresses
    union all select 'totals', 'no_block', count(*) from addresses where mb_2021_code is null
    union all select 'totals', 'no_point', count(*) from addresses where lon + lat is null
)
select *, round(10000 * n / nullif((select count(*) from addresses), 0)) / 100 as pct from counted

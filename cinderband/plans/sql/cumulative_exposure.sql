with exposed as materialized (
    select * from {{exposed_homes_layer}} where mb_category = 'Residential'
), all_homes as (
    select * from {{address_homes}} where is_residential
), yearly as (
    select year::int as as_of_year, count(address_pid) as homes
    from range(1902, 2027) years(year) left join exposed on coalesce(first_exposed, 1902) <= year
    group by all
)
select *,
       round(1000 * homes / nullif((select count(*) from all_homes), 0)) / 10 as pct_of_all_homes,
       round(100 * homes / nullif((select count(*) from exposed), 0)) as pct_of_exposed
from yearly

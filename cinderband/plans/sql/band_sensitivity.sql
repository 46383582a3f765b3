with shapes as (select * from {{stored_fires}} where firetype = 1), spots as materialized (
    select x, y, 2000 as reach, mb_category_2021 as category
    from {{precise_addresses}} join {{state_blocks}} on mb_2021_code = mb_code_2021
), nearest as materialized (
    select category, least_m
    from spots join (select x, y, min(distance_m) as least_m
          from {{shape_distances}} group by all) using (x, y)
), widths as (
    select width::int as within_m, count(*) filter (category = 'Residential') as homes,
           count(*) filter (category = 'Primary Production') as farm_addresses
    from range(0, 2001, 50) steps(width) left join nearest on least_m <= width group by all
)
select *, homes - lag(homes, 1, 0) over (order by within_m) as added_homes,
       homes / nullif((select count(*) from spots where category = 'Residential'), 0)
           as share_of_homes
from widths

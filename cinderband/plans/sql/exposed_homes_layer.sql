select address_pid, sa2_name_2021 as sa2_name, sa4_name_2021 as sa4_name,
       mb_category_2021 as mb_category, if(min(distance_m) = 0, 0, 100) as within_m,
       count(*) filter (distance_m = 0) as fires_on_site,
       max(season) filter (distance_m = 0) as last_burnt_season, min(season) as first_exposed, x, y
from {{precise_addresses}} join {{state_blocks}} on mb_2021_code = mb_code_2021
join {{wildfire_distances}} using (address_pid)
where distance_m <= 100 and mb_category in ('Residential', 'Primary Production')
group by all

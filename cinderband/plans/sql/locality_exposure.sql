select locality_pid, postcode, count(distinct address_pid) as addresses,
       count(distinct address_pid) filter (distance_m = 0) as in_footprint,
       count(distinct address_pid) filter (distance_m <= 100) as within_100m,
       count(distinct address_pid) filter (distance_m <= 500) as within_500m,
       count(distinct address_pid) filter (distance_m <= 1000) as within_1km,
       count(distinct street_locality_pid) filter (distance_m <= 100) as streets_100m,
       count(distinct fire_id) filter (distance_m <= 100) as fires_100m,
       max(season) filter (distance_m <= 100) as last_season_100m
from {{precise_addresses}} left join {{wildfire_distances}} using (address_pid)
group by all

with shapes as materialized (
    select *, objectid as shape_id, true as shift from {{revised_fires}} where firetype = 1
), spots as materialized (select *, 1000 as reach from {{precise_addresses}}), rebuilt as (
    select address_pid, min(band_m) as min_band_m, count(*) filter (band_m = 0) as fires_on_site,
           count(distinct shape_id) as fires_within_max_band,
           max(season) filter (band_m = 0) as last_burnt_season,
           max(season) as last_fire_nearby_season
    from {{shape_distances}} join spots using (x, y) join shapes using (shape_id)
    join {{bands}} on distance_m <= band_m
    group by all
), earlier as (
    select * exclude (mb_2021_code, locality_pid, postcode) from {{build_address_exposure}}
)
select address_pid,
       case when earlier.min_band_m is null then 'added'
           when rebuilt.min_band_m is null then 'removed'
            when earlier is not distinct from rebuilt then 'same' else 'changed' end as outcome,
       rebuilt.* exclude (address_pid)
from earlier full join rebuilt using (address_pid)

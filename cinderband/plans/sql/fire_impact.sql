with reached as (
    select fire_id, distance_m, is_residential, is_primary_production, persons / homes as per_home,
           is_residential and distance_m <= 100 as home_near,
           count(*) filter (distance_m <= 100) over (partition by address_pid) as fires_near
    from {{wildfire_distances}} join {{address_homes}} using (address_pid)
    left join {{zones_100m}} using (sa1_code)
)
select fire_id, season as season_start_year,
       count(*) filter (is_residential and distance_m = 0) as homes_inside,
       count(*) filter (home_near) as homes_100m, count(*) filter (is_residential) as homes_1km,
       count(*) filter (is_primary_production and distance_m <= 100) as farms_100m,
       count(*) filter (home_near and fires_near = 1) as sole_homes_100m,
       coalesce(sum(per_home) filter (home_near), 0) as persons_100m
from {{stored_fires}} left join reached using (fire_id)
where firetype = 1 group by all

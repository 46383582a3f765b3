with shapes as materialized (select * from {{stored_fires}} where firetype = 2),
spots as materialized (
    select address_pid, x, y, 1000 as reach, max(season) as wildfire_season
    from {{exposed_homes_layer}} join {{wildfire_distances}} using (address_pid)
    where mb_category = 'Residential' and distance_m <= 100 and season is not null group by all
), burns as (
    select * from {{shape_distances}} join shapes using (shape_id)
)
select address_pid, wildfire_season, count(fire_id) as earlier_burns,
       first(fire_id order by season desc, fire_id) as burn_id, max(season) as burn_season,
       wildfire_season - burn_season as years_before
from spots left join burns on (spots.x, spots.y) = (burns.x, burns.y) and season < wildfire_season
group by address_pid, wildfire_season

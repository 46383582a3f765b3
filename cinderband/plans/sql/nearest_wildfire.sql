with shapes as materialized (select * from {{stored_fires}} where firetype = 1),
spots as materialized (select *, 1e9 as reach from {{precise_addresses}}), tied as (
    select * from {{shape_distances}}
    qualify distance_m <= min(distance_m) over (partition by x, y) + 1e-6
), nearest as (
    select x, y, min(shape_id) as shape_id, min(distance_m) as distance_m from tied group by all
)
select address_pid, fire_id, season as season_start_year, distance_m
from spots left join nearest using (x, y) left join shapes using (shape_id)

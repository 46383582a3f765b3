-- Each precise address with each wildfire within 1 km.
with shapes as materialized (select * from {{stored_fires}} where firetype = 1),
spots as materialized (select *, 1000 as reach from {{precise_addresses}})
select address_pid, fire_id, season, distance_m
from {{shape_distances}} join spots using (x, y) join shapes using (shape_id)

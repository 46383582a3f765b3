with shapes as materialized (select * from {{stored_fires}} where firetype = 1),
spots as materialized (select *, 1000 as reach from {{geocode_points}} where date_retired is null)
select geocode_pid, address_pid, status, min(band_m) as min_band_m,
       if(status = 'ok', count(*) filter (band_m = 0), null) as fires_on_site,
       max(season) as last_fire_nearby_season
from spots left join {{shape_distances}} using (x, y) left join shapes using (shape_id)
left join {{bands}} on distance_m <= band_m
group by geocode_pid, address_pid, status

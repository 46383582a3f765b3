with shapes as (select * from {{stored_fires}} where firetype = 1), spots as materialized (
    select lon, lat, x, y, 1000 as reach, count(*) as addresses,
           count(distinct locality_pid) as localities
    from {{ingest_addresses}}
    where geocoded_level is distinct from 7 and lon + lat is not null group by all
)
select lon, lat, addresses, localities, min(band_m) as min_band_m
from spots left join {{shape_distances}} using (x, y) left join {{bands}} on distance_m <= band_m
group by all

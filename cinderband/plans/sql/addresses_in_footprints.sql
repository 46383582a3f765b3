with shapes as materialized {{stored_fires}},
spots as materialized (select *, 0 as reach from {{ingest_addresses}})
select address_pid, fire_id, geocoded_level, fire_type, season as season_start_year
from {{shape_distances}} join spots using (x, y) join shapes using (shape_id)

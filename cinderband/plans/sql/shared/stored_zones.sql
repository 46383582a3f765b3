-- The zone boundaries, usable as the relation shapes.
select * exclude (geom), sa1_code21 as shape_id, false as shift,
       st_asgeojson(st_geomfromwkb(geom))::json as geometry
from zone_boundaries

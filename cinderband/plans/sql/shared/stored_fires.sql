-- The fire record with decoded types and seasons, also usable as the relation shapes.
select objectid as fire_id, objectid as shape_id, firetype,
       case firetype when 1 then 'Wildfire' when 2 then 'Prescribed Burn' else 'Unknown' end
           as fire_type,
       if(fireyear < 10000, fireyear, fireyear // 100)::int as season,
       true as shift, st_asgeojson(st_geomfromwkb(geom))::json as geometry
from fire_history

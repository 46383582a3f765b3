with shapes as (
    select 'fires' as layer, fire_id::varchar as feature_id, 4283 as epsg,
           layer || feature_id as shape_id, shift, geometry
    from {{stored_fires}}
    union all
    select 'zones', sa1_code21, 7844, 'zones' || sa1_code21, shift, geometry from {{stored_zones}}
)
select layer, feature_id, epsg, upper(geom_type) as geom_type, rings, vertices,
       min_lon, min_lat, max_lon, max_lat
from shapes left join {{shape_counts}} using (shape_id)

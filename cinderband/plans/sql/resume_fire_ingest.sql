with shapes as materialized (
    select *, objectid as shape_id, true as shift from (
        select *, 'stored' as origin, st_asgeojson(st_geomfromwkb(geom))::json as geometry
        from fire_history
        union all by name
        select *, 'appended' as origin from {{feed_fires}}
        where objectid > (select coalesce(max(objectid), -1) from fire_history))
)
select objectid, origin, firetype, firename, fireyear, intensity, areaha, vertices
from shapes left join {{shape_counts}} using (shape_id)

-- The make-up and bounds of each non-null geometry of the relation shapes.
with typed as materialized (select shape_id, geometry ->> 'type' as geom_type from shapes)
select shape_id, geom_type, count(distinct polygon_no)::int as polygons,
       count(*) filter (vertex_no = 0)::int as rings, count(vertex_no)::int as vertices,
       min(lon) as min_lon, min(lat) as min_lat, max(lon) as max_lon, max(lat) as max_lat
from typed left join {{shape_vertices}} using (shape_id)
where geom_type in ('Polygon', 'MultiPolygon')
group by all

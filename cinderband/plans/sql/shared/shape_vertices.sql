-- One row per position of the relation shapes(shape_id, shift, geometry as GeoJSON).
with nested as (
    select shape_id, shift,
           case geometry ->> 'type'
               when 'Polygon' then [try_cast(geometry -> 'coordinates' as double[][][])]
               when 'MultiPolygon' then try_cast(geometry -> 'coordinates' as double[][][][])
           end as items
    from shapes
), polygons as (
    select * replace (unnest(items) as items), generate_subscripts(items, 1) - 1 as polygon_no
    from nested
), rings as (
    select * replace (unnest(items) as items), generate_subscripts(items, 1) - 1 as ring_no
    from polygons
), vertices as (
    select * replace (unnest(items) as items), generate_subscripts(items, 1) - 1 as vertex_no
    from rings
)
select * exclude (items), items[1] as lon, items[2] as lat from vertices

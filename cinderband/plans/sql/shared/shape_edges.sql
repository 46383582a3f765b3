-- The projected edges of the relation shapes. A shape with impossible degrees has none.
-- Repair comes before projection, so edges that cross are split there, in the plane of the degrees.
with stored as materialized (
    select *, lead(lon) over along - lon as dx, lead(lat) over along - lat as dy
    from {{shape_vertices}}
    window along as (partition by shape_id, polygon_no, ring_no order by vertex_no)
), strips as materialized (
    select *, unnest(generate_series(floor(200 * least(lon, lon + dx))::int,
                                     floor(200 * greatest(lon, lon + dx))::int)) as strip
    from stored
), crossings as (
    select distinct a.* exclude (strip), a.dx * b.dy - a.dy * b.dx as turn,
           ((b.lon - a.lon) * b.dy - (b.lat - a.lat) * b.dx) / turn as s,
           ((b.lon - a.lon) * a.dy - (b.lat - a.lat) * a.dx) / turn as t
    from strips a join strips b using (shape_id, strip)
    where s between 1e-9 and 1 - 1e-9 and t between 1e-9 and 1 - 1e-9
), positions as (
    select *, 0 as s from stored
    union all by name
    select * replace (round(lon + s * dx, 12) as lon, round(lat + s * dy, 12) as lat) from crossings
)
select shape_id, polygon_no, ring_no, x as ax, y as ay,
       lead(x) over along as bx, lead(y) over along as "by",
       first(x) over along as x0, first(y) over along as y0
from {{projected}}
window along as (partition by shape_id, polygon_no, ring_no order by vertex_no, s)
qualify bx is not null and bool_and(x is not null) over (partition by shape_id)

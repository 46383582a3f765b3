-- Shell areas less hole areas of the relation shapes, in square metres.
select shape_id, sum(if(ring_no = 0, area, -area)) as area_m2
from (
    select shape_id, ring_no, abs(sum((ax - x0) * ("by" - y0) - (bx - x0) * (ay - y0))) / 2 as area
    from {{shape_edges}}
    group by shape_id, polygon_no, ring_no
)
group by shape_id

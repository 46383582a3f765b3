with shapes as {{stored_fires}}, positions as {{shape_vertices}}
select shape_id as fire_id, polygon_no::int as polygon_no, ring_no::int as ring_no,
       vertex_no::int as vertex_no, x, y
from {{projected}}

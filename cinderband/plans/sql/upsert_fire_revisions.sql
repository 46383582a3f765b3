with shapes as materialized (select *, objectid as shape_id, true as shift from {{revised_fires}})
select objectid, outcome, firetype, firename, fireyear, intensity, areaha, min_lon
from shapes left join {{shape_counts}} using (shape_id)

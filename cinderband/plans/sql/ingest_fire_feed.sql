with shapes as materialized (select *, objectid as shape_id, true as shift from {{feed_fires}})
select objectid, request_id, firetype, firename, fireno, fireyear, firelabel, startdate, enddate,
       intensity, areaha, npwsbranch, npwsarea, geom_type, vertices
from shapes left join {{shape_counts}} using (shape_id)

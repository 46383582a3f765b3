select fires_on_site, count(*) as addresses
from (select count(*) as fires_on_site
      from {{wildfire_distances}} where distance_m = 0 group by address_pid)
group by all order by fires_on_site limit 8

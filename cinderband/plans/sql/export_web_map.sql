select address_pid, round(lon::decimal(18, 9), 5)::double as lon,
       round(lat::decimal(18, 9), 5)::double as lat, within_m as band_m,
       (dense_rank() over (order by sa2_name nulls last) - 1)::int as sa2, sa2_name,
       coalesce(last_burnt_season, 0) as last_burnt, fires_on_site,
       (mb_category = 'Primary Production')::int as farm,
       coalesce(first_exposed, 0) as first_exposed
from {{exposed_homes_layer}} join {{ingest_addresses}} using (address_pid)

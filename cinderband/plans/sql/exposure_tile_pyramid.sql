with homes as (
    select *, unnest(range(5, 17))::int as zoom
    from {{address_homes}} join {{ingest_addresses}} using (address_pid)
    where is_residential and lon is not null and lat between -85 and 85
)
select zoom, floor(2 ^ zoom * (lon + 180) / 360)::int as tile_x,
       floor(2 ^ zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2)::int as tile_y,
       count(*) as homes, count(*) filter (min_band_m = 0) as in_footprint,
       count(*) filter (min_band_m <= 100) as within_100m,
       max(last_burnt_season) as last_burnt_season
from homes group by all

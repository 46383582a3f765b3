select address_pid, mb_2021_code, locality_pid, postcode, min(band_m) as min_band_m,
       count(if(band_m = 0, 1, null)) as fires_on_site,
       count(distinct fire_id) as fires_within_max_band,
       max(if(band_m = 0, season_start_year, null)) as last_burnt_season,
       max(season_start_year) as last_fire_nearby_season
from {{exposure_pairs}} join {{ingest_addresses}} using (address_pid)
group by all

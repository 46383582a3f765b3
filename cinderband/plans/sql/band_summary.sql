with latest as (
    select band_m, address_pid, max(season_start_year) as season
    from {{exposure_pairs}} group by all
)
select band_m as within_m, count(*) as addresses,
       round(10000 * count(*) / (select count(*) from {{precise_addresses}})) / 100 as pct_of_nsw,
       count(*) filter (season >= 2000) as since_2000,
       count(*) filter (season >= 2019) as since_black_summer
from latest group by band_m

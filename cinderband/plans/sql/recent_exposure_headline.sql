with homes as (
    select scenario, address_pid, sa1_code, is_residential, is_primary_production,
           min(band_m) filter (season_start_year >= scenario) as min_band_m
    from (select *, unnest([2000, 2019]) as scenario from {{address_homes}})
    left join {{exposure_pairs}} using (address_pid)
    group by all
)
select scenario as since_season, band_m as within_m, sum(homes_exposed)::bigint as homes,
       sum(farm_addresses_exposed)::bigint as farm_addresses,
       sum(persons_exposed)::bigint as persons,
       count(nullif(homes_exposed, 0)) as sa1s_touched
from {{apportioned}} group by all

-- Census counts scaled by each zone's exposed share of the relation homes, per scenario and band.
with counted as (
    select scenario, sa1_code, band_m, count(*) filter (is_residential) as homes,
           count(*) filter (is_residential and min_band_m <= band_m) as homes_exposed,
           count(*) filter (is_primary_production) as farm_addresses,
           count(*) filter (is_primary_production and min_band_m <= band_m)
               as farm_addresses_exposed
    from (select *, unnest([0, 100, 500, 1000]) as band_m from homes) group by all
), shares as (
    select *, if(homes > 0, homes_exposed / homes, 0) as share_exposed from counted
)
select shares.*, persons,
       round(columns('^(persons|age_.*)$') * share_exposed)::bigint as "\1_exposed",
       median_age, median_hh_income_weekly
from shares join {{ingest_blocks_and_census}} using (sa1_code)

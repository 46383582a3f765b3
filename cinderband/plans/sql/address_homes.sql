select address_pid, mb_category_2021 as mb_category, sa1_code_2021 as sa1_code,
       sa2_name_2021 as sa2_name, sa4_name_2021 as sa4_name, gccsa_name_2021 as gccsa_name,
       mb_category = 'Residential' as is_residential,
       mb_category = 'Primary Production' as is_primary_production,
       min_band_m, fires_on_site, last_burnt_season, last_fire_nearby_season
from {{precise_addresses}} join {{state_blocks}} on mb_2021_code = mb_code_2021
left join {{build_address_exposure}} using (address_pid)

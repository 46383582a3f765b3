select band_m as within_m, sum(homes_exposed)::bigint as homes,
       sum(farm_addresses_exposed)::bigint as farm_addresses,
       sum(persons_exposed)::bigint as persons,
       sum(age_65_74_exposed + age_75_84_exposed + age_85_plus_exposed)::bigint as persons_65_plus,
       sum(age_0_4_exposed + age_5_14_exposed)::bigint as persons_under_15,
       count(nullif(homes_exposed, 0)) as sa1s_touched
from {{build_zone_population}} group by all

select *, age_65_74_exposed + age_75_84_exposed + age_85_plus_exposed as persons_65_plus
from {{build_zone_population}} where band_m = 100

-- The zone layer without its geometry.
with shapes as (select * from {{stored_zones}} where ste_name21 = 'New South Wales'), by_band as (
    select sa1_code, list(homes_exposed order by band_m) as exposed
    from {{build_zone_population}} group by all
)
select sa1_code21 as sa1_code, sa2_name21 as sa2_name, sa4_name21 as sa4_name,
       homes, persons, median_age, median_hh_income_weekly,
       exposed[1] as homes_in_footprint, exposed[2] as homes_100m, exposed[3] as homes_500m,
       exposed[4] as homes_1km, share_exposed as share_100m, persons_exposed as persons_100m,
       persons_65_plus as persons_65plus_100m, area_m2
from shapes left join {{shape_areas}} using (shape_id)
left join (from by_band join {{zones_100m}} using (sa1_code)) on sa1_code = sa1_code21

select sa4_name_2021 as sa4_name,
       row_number() over (partition by sa4_name_2021 order by persons_65_plus desc, sa1_code)::int
           as position,
       sa1_code, persons_65_plus, homes_exposed, persons_exposed, median_age
from (select distinct sa1_code_2021, sa4_name_2021 from {{state_blocks}})
join {{zones_100m}} on sa1_code = sa1_code_2021
where persons_65_plus > 0 qualify position <= 5

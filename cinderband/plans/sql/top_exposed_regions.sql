with regions as (
    select sa2_name_2021 as sa2_name, sa4_name_2021 as sa4_name,
           sum(homes_exposed)::bigint as homes, sum(persons_exposed)::bigint as persons,
           round(1000 * sum(homes_exposed) / nullif(sum(zones.homes), 0)) / 10 as pct_of_homes
    from (select distinct sa1_code_2021, sa2_name_2021, sa4_name_2021 from {{state_blocks}})
    join {{zones_100m}} zones on sa1_code = sa1_code_2021
    group by all
)
select row_number() over (order by persons desc nulls last, sa2_name, sa4_name)::int as position, *
from regions qualify position <= 15

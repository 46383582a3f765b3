with memberships as (
    select distinct sa1_code_2021 as sa1_code,
           unnest(['sa2', 'sa3', 'sa4', 'gccsa']) as region_level,
           unnest([sa2_name_2021, sa3_name_2021, sa4_name_2021, gccsa_name_2021]) as region_name
    from {{state_blocks}}
)
select region_level, region_name, count(*) as zones, sum(homes_exposed)::bigint as homes,
       sum(persons_exposed)::bigint as persons
from memberships join {{zones_100m}} using (sa1_code) group by all

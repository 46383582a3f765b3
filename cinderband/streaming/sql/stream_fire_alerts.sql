with shapes as materialized (
    select *, [request_id, position] as shape_id, true as shift
    from {{feed_versions}} where firetype = 1
), spots as materialized (
    select *, 100 as reach
    from {{precise_addresses}} join {{state_blocks}} on mb_2021_code = mb_code_2021
    where mb_category_2021 in ('Residential', 'Primary Production')
)
select objectid as fire_id, address_pid, sa1_code_2021 as sa1_code,
       if(min(distance_m) = 0, 0, 100) as within_m,
       make_timestamp(epoch_us(min(fetched_at))) as first_reported
from {{shape_distances}} join spots using (x, y) join shapes using (shape_id)
group by all

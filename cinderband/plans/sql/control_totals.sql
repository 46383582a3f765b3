with census as {{ingest_blocks_and_census}}, addresses as {{ingest_addresses}},
pairs as {{exposure_pairs}}, tagged as {{address_homes}}
select 'fires' as measure, count(*) as total from fire_history
union all select 'wildfires', count(*) from fire_history where firetype = 1
union all select 'addresses', count(*) from addresses
union all select 'precise_addresses', count(*) from addresses where geocoded_level = 7
union all select 'pairs', count(*) from pairs
union all select 'exposed_addresses', count(distinct address_pid) from pairs
union all select 'state_blocks', count(*) from {{state_blocks}}
union all select 'census_zones', count(*) from census
union all select 'census_persons', coalesce(sum(persons), 0)::bigint from census
union all select 'tagged_addresses', count(*) from tagged
union all select 'homes', count(*) from tagged where is_residential
union all select 'homes_with_census', count(*)
from tagged join census using (sa1_code) where is_residential

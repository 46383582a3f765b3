select make_timestamp(floor(epoch(fetched_at) / 3600)::bigint * 3600000000) as hour_start,
       count(*) as requests, count(*) filter (http_status is null) as no_response,
       count(*) filter (http_status <> 200) as http_errors,
       count(*) filter (http_status = 200 and body is null) as broken_bodies,
       count(*) filter (has_error) as error_bodies,
       coalesce(sum(len(features)), 0)::bigint as features, min(page_size) as min_page_size
from {{responses}} group by 1

with crawls as (
    select crawl_id, count(*) as requests,
           count(*) filter (features is null and advertised is null) as failed,
           last(advertised order by fetched_at, request_id) filter (advertised is not null)
               as latest_count,
           count(*) filter (len(features) = 0) > 0 as finished
    from {{responses}} group by all
), delivered as (
    select crawl_id, count(distinct objectid) as fires from {{feed_versions}} group by all
)
select crawl_id, requests, failed, latest_count as advertised, coalesce(fires, 0) as fetched,
       finished, fetched = latest_count as count_matches
from crawls left join delivered using (crawl_id)

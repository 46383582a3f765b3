-- The fire record with the feed merged in, and what happened to each fire.
with stored as (
    select * exclude (geom), st_asgeojson(st_geomfromwkb(geom))::json as geometry from fire_history
), fed as (
    select * exclude (crawl_id, request_id, fetched_at, position) from {{feed_fires}}
), versions as (
    select *, row(firetype, firename, fireno, fireyear, firelabel, startdate, enddate, intensity,
                  areaha, npwsbranch, npwsarea, geometry ->> 'type',
                  try_cast(geometry -> 'coordinates' as double[][][]),
                  try_cast(geometry -> 'coordinates' as double[][][][])) as content
    from (select *, false as in_feed from stored
        union all by name select *, true as in_feed from fed)
)
select * exclude (content, in_feed),
       if(fireyear < 10000, fireyear, fireyear // 100)::int as season,
       case when not in_feed then 'kept'
            when count(*) over fire = 1 then 'inserted'
            when count(distinct content) over fire = 1 then 'unchanged'
            else 'updated' end as outcome
from versions
window fire as (partition by objectid)
qualify in_feed = max(in_feed) over fire

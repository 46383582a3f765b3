-- Every keyed feature of every good page.
with listed as (
    select crawl_id, request_id, fetched_at, unnest(features) as feature,
           generate_subscripts(features, 1) as position
    from {{responses}}
)
select crawl_id, request_id, fetched_at, position,
       try_cast((feature -> '$.properties.OBJECTID')::varchar as bigint) as objectid,
       try_cast((feature -> '$.properties.FireType')::varchar as int) as firetype,
       feature ->> '$.properties.FireName' as firename,
       feature ->> '$.properties.FireNo' as fireno,
       try_cast((feature -> '$.properties.FireYear')::varchar as bigint) as fireyear,
       feature ->> '$.properties.Label' as firelabel,
       try_cast((feature -> '$.properties.StartDate')::varchar as double) as startdate,
       try_cast((feature -> '$.properties.EndDate')::varchar as double) as enddate,
       try_cast((feature -> '$.properties.Intensity')::varchar as double) as intensity,
       try_cast((feature -> '$.properties.AreaHa')::varchar as double) as areaha,
       feature ->> '$.properties.NPWSBranch' as npwsbranch,
       feature ->> '$.properties.NPWSArea' as npwsarea,
       if(json_type(feature, '$.geometry') = 'OBJECT', feature -> 'geometry', null) as geometry
from listed
where objectid is not null

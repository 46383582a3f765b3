-- Each distinct request, with its body if that is a complete JSON object sent with status 200.
with parsed as (
    select distinct *,
           case when http_status = 200 and json_valid(response_body) then
               case when json_type(response_body) = 'OBJECT' then response_body::json end
           end as body
    from fire_pages
)
select *, json_exists(body, '$.error') as has_error,
       if(not has_error and json_type(body, '$.features') = 'ARRAY', body -> '$.features[*]', null)
           as features,
       if(not has_error and features is null and json_type(body, '$.count') like '%BIGINT',
          try_cast(body ->> 'count' as bigint), null) as advertised
from parsed

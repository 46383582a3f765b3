-- Each distinct geocode row with its point.
with positions as (
    select distinct address_default_geocode_pid as geocode_pid, address_detail_pid as address_pid,
           date_created, nullif(date_retired, '') as date_retired,
           nullif(geocode_type_code, '') as geocode_type, false as shift,
           if(isfinite(try_cast(longitude as double)), try_cast(longitude as double), null) as lon,
           if(isfinite(try_cast(latitude as double)), try_cast(latitude as double), null) as lat
    from address_geocode
)
select *, case when lon is null or lat is null then 'missing'
               when x is null then 'out_of_range' else 'ok' end as status
from {{projected}}

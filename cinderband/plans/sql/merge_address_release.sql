with releases as (
    select day, address_pid, lon, lat
    from (select *, unnest(['2021-08-31', '2026-08-31']) as day from address_detail) detail
    join {{geocode_points}} geocode on address_pid = address_detail_pid
    where day >= greatest(detail.date_created, geocode.date_created)
      and day < least(nullif(detail.date_retired, ''), geocode.date_retired, '9999')
    qualify row_number() over (
        partition by day, address_pid order by geocode.date_created desc, geocode_pid desc) = 1
)
select address_pid,
       case when earlier.day is null then 'inserted' when later.day is null then 'deleted'
            else 'moved' end as outcome,
       earlier.lon as old_lon, earlier.lat as old_lat, later.lon as new_lon, later.lat as new_lat
from (from releases where day < '2022') earlier
full join (from releases where day > '2022') later using (address_pid)
where outcome <> 'moved' or old_lon is distinct from new_lon or old_lat is distinct from new_lat

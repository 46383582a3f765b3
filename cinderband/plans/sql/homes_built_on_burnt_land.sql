with homes as (
    select address_pid,
           year(if(regexp_full_match(date_created, '\d{4}-\d\d-\d\d'),
                   try_cast(date_created as date), null)
                - interval 6 months)::int as created_season
    from {{address_homes}} join address_detail on address_pid = address_detail_pid
    where is_residential
)
select created_season, count(distinct address_pid) as homes,
       count(distinct address_pid) filter (distance_m = 0 and season < created_season)
           as on_burnt_land,
       count(distinct address_pid) filter (distance_m <= 100 and season < created_season)
           as beside_burnt_land,
       count(distinct address_pid) filter (distance_m <= 100 and season > created_season)
           as reached_later
from homes left join {{wildfire_distances}} using (address_pid)
group by all

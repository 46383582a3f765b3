with reached as (
    select address_pid, season, min(season) over (partition by address_pid) as first_season
    from {{wildfire_distances}} join {{address_homes}} using (address_pid)
    where is_residential and distance_m <= 100
)
select year::int as season, count(distinct address_pid) filter (reached.season = year) as homes,
       count(distinct address_pid) filter (first_season = year) as new_homes,
       count(distinct address_pid) as homes_last_5
from range(1902, 2027) years(year) left join reached on reached.season between year - 4 and year
group by year

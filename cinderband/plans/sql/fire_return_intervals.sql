with burns as (
    select address_pid, list_sort(list(distinct season)) as seasons
    from {{wildfire_distances}} where distance_m = 0 and season is not null group by all
), spaced as (
    select *, list_transform(seasons[2:], lambda season, i: season - seasons[i]) as gaps from burns
)
select address_pid, len(seasons)::int as burn_seasons, seasons[1] as first_season,
       seasons[-1] as last_season, list_min(gaps) as shortest_interval,
       list_max(gaps) as longest_interval, list_avg(gaps) as mean_interval
from spaced where len(seasons) > 1

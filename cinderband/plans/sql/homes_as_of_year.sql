select address_pid, if(mb_category = 'Residential', 'home', 'farm address') as kind,
       within_m, fires_on_site,
       first_exposed || '–' || right((first_exposed + 1)::varchar, 2) as first_label,
       last_burnt_season || '–' || right((last_burnt_season + 1)::varchar, 2) as last_label
from {{exposed_homes_layer}} where coalesce(first_exposed <= 2009, true)

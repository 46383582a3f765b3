select season as season_start_year,
       case firetype when 1 then 'Wildfire' when 2 then 'Prescribed Burn' else 'Unknown' end
           as fire_type,
       count(*) as fires, sum(areaha) as published_ha
from {{revised_fires}} group by all

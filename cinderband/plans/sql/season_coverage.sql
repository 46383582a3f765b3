select min(season) as first_season, max(season) as last_season, count(distinct season) as seasons,
       coalesce(last_season - first_season + 1 - seasons, 0) as missing_seasons
from {{stored_fires}}

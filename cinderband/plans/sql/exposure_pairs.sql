select address_pid, fire_id, band_m, season as season_start_year
from {{wildfire_distances}} join {{bands}} on distance_m <= band_m

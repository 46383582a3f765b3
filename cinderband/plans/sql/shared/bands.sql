select unnest([0, 100, 500, 1000]) as band_m

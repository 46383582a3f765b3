select geocode_pid, status, x, y from {{geocode_points}}

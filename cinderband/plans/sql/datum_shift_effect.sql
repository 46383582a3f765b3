with shapes as materialized (
    select {'fire': fire_id, 'moved': moved} as shape_id, moved as shift, geometry
    from (select *, unnest([true, false]) as moved from {{stored_fires}} where firetype = 1)
), spots as materialized (select *, 1000 as reach from {{precise_addresses}}), tightest as (
    select address_pid, min(band_m) filter (shape_id.moved) as band_m,
           min(band_m) filter (not shape_id.moved) as unshifted_band_m
    from {{shape_distances}} join spots using (x, y) join {{bands}} on distance_m <= band_m
    group by address_pid
)
select * from tightest where band_m is distinct from unshifted_band_m

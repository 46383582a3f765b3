with shares as (
    select sa1_code, share_100m, min(share_100m) over () as low,
           (max(share_100m) over () - low) / 5 as width
    from {{zone_exposure_attributes}} where share_100m is not null
), classed as (
    select *, list_min(list_filter([1, 2, 3, 4, 5], lambda k: share_100m <= low + k * width + 1e-9))
               as share_class
    from shares
)
select sa1_code, share_100m, share_class, low + (share_class - 1) * width as class_from,
       low + share_class * width as class_to,
       printf('%.0f%% – %.0f%%', 100 * class_from, 100 * class_to) as class_label
from classed

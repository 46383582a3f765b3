with geocodes as (
    select * from {{geocode_points}} where date_retired is null
    qualify row_number() over (partition by address_pid
        order by date_created desc, geocode_pid desc) = 1
), links as (
    select address_detail_pid as address_pid, nullif(mb_2021_code, '') as mb_2021_code
    from address_block_link link join block_register block using (mb_2021_pid)
    where mb_2021_pid <> '' and concat(link.date_retired, block.date_retired) = ''
    qualify row_number() over (
        partition by address_detail_pid
        order by link.date_created desc, address_mesh_block_2021_pid desc) = 1
), details as (
    select nullif(columns(*), '') as "\0" from address_detail
)
select address_pid, try_cast(level_geocoded_code as int) as geocoded_level,
       try_cast(confidence as int) as confidence, flat_number, number_first, street_locality_pid,
       locality_pid, postcode, primary_secondary, geocode_type, lon, lat, mb_2021_code, x, y
from details join geocodes on address_pid = address_detail_pid left join links using (address_pid)
where details.date_retired is null

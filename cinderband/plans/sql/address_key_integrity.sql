with live as (
    select address_detail_pid as pid from address_detail where coalesce(date_retired, '') = ''
), named as (
    select 'geocode' as kind, address_detail_pid as pid, address_default_geocode_pid, null as block
    from address_geocode where coalesce(date_retired, '') = '' and pid <> ''
    union
    select 'link', address_detail_pid, address_mesh_block_2021_pid, nullif(mb_2021_pid, '')
    from address_block_link where coalesce(date_retired, '') = '' and address_detail_pid <> ''
)
select pid as address_pid, 'no_' || kind as problem, 0::bigint as n
from (select pid, unnest(['geocode', 'link']) as kind from live) anti join named using (pid, kind)
union all
select pid, 'many_' || kind || 's', count(*) from named semi join live using (pid)
group by all having count(*) > 1
union all
select pid, 'orphan_' || kind, count(*) from named anti join live using (pid) group by all
union all
select pid, 'dead_block', count(*)
from named semi join live using (pid)
anti join block_register on block = mb_2021_pid and coalesce(date_retired, '') = ''
where kind = 'link' group by all

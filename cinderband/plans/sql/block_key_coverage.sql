select coalesce(mb_category_2021, '(no match)') as mb_category, count(*) as addresses,
       round(10000 * addresses / sum(addresses) over ()) / 100 as pct
from {{precise_addresses}} left join {{state_blocks}} on mb_2021_code = mb_code_2021
group by 1

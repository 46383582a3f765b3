select (floor(first_exposed / 10) * 10)::int as decade, count(*) as homes
from {{exposed_homes_layer}} where mb_category = 'Residential' and first_exposed is not null
group by all

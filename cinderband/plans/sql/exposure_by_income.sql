with inhabited as (
    select *, median_hh_income_weekly as income from {{zones_100m}} where persons > 0 and income > 0
), ranked as (
    select *, sum(persons) over (order by income) - sum(persons) over (partition by income)
               as poorer,
           sum(persons) over () as everyone
    from inhabited
)
select (1 + 5 * poorer // everyone)::int as quintile, count(*) as zones,
       min(income) as min_income, max(income) as max_income,
       sum(homes)::bigint as homes, sum(homes_exposed)::bigint as homes_exposed,
       sum(persons)::bigint as persons, sum(persons_exposed)::bigint as persons_exposed,
       sum(persons_exposed) / sum(persons) as share_of_persons
from ranked group by 1

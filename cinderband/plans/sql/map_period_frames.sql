with periods as (
    select (floor(season / 5) * 5)::int as period_from, count(*) as fires
    from {{stored_fires}} where firetype = 1 and geometry is not null group by all
)
select year::int as as_of_year, period_from, fires,
       case when year - period_from <= 5 then 'recent'
            when year - period_from <= 30 then 'middle' else 'old' end as recency,
       case when period_from < 1900 then null
            when period_from < 1950 then 'before 1950'
            when period_from < 2000 then '1950–1999'
            when period_from < 2019 then '2000–2018'
            when period_from < 2030 then '2019 onward' end as era
from range(1902, 2027) years(year) join periods on period_from <= year

with homes as (select *, 0 as scenario from {{address_homes}})
select * exclude (scenario) from {{apportioned}}

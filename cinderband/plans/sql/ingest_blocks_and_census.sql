select sa1_code_2021 as sa1_code, tot_p_p as persons, columns('^(age_.*)_yr_p$') as "\1",
       age_85ov_p as age_85_plus, median_age_persons as median_age,
       median_tot_hhd_inc_weekly as median_hh_income_weekly, median_rent_weekly,
       count(mb_code_2021) as blocks, sum(area_albers_sqkm) as area_sqkm
from census_counts join census_medians using (sa1_code_2021)
left join {{state_blocks}} using (sa1_code_2021)
group by all

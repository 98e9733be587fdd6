SELECT fips, date,
       unnest(['gdp_growth', 'education', 'income', 'poverty', 'unemployment',
               'employment_change', 'population_change']) AS indicator,
       unnest([county_gdp_growth, co_hsg, household_income, co_percent_in_pov, co_unemployment_rate,
               county_emp_5_yr_rounded, county_pop_change_10_yr_rounded]) AS county_value,
       unnest([add_gdp_chg, add_hsg, add_hhi, add_percent_in_pov, add_ur,
               add_emp_chg_5_yr, add_pop_change_10_yr_rounded]) AS district_value,
       unnest([gdp_growth, high_school_graduation_rate, median_household_income, poverty_rate,
               unemployment_rate, employment_change_5_yr, population_change_10_yr]) AS state_value,
       unnest([us_gdp_growth, us_hsg, us_median_household_income, us_poverty_rate,
               us_unemployment_rate, us_employment_change_5_yr, us_population_change_10_yr])
           AS nation_value
FROM @county_mart AS c
LEFT JOIN @state_mart AS s USING (state_abbr, date)
LEFT JOIN @national_mart AS n USING (date)

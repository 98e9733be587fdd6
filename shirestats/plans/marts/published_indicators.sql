WITH county_table AS @county_mart
SELECT 'county' AS geo_level, state_abbr, fips AS geo_id, date, county_gdp_growth AS gdp_growth,
       co_hsg AS education, household_income AS income, co_percent_in_pov AS poverty,
       co_unemployment_rate AS unemployment, county_emp_5_yr_rounded AS employment_change,
       county_pop_change_10_yr_rounded AS population_change
FROM county_table
UNION ALL
SELECT DISTINCT 'district', state_abbr, district, date, add_gdp_chg, add_hsg, add_hhi,
       add_percent_in_pov, add_ur, add_emp_chg_5_yr, add_pop_change_10_yr_rounded
FROM county_table WHERE district IS NOT NULL
UNION ALL
SELECT 'state', state_abbr, state_abbr, date, gdp_growth, high_school_graduation_rate,
       median_household_income, poverty_rate, unemployment_rate, employment_change_5_yr,
       population_change_10_yr
FROM @state_mart AS s
UNION ALL
SELECT 'national', 'US', 'US', date, us_gdp_growth, us_hsg, us_median_household_income,
       us_poverty_rate, us_unemployment_rate, us_employment_change_5_yr, us_population_change_10_yr
FROM @national_mart AS n

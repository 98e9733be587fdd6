SELECT mart, date, count(*) AS n_rows, count(income) AS n_income, count(rate) AS n_unemployment,
       count(growth) AS n_gdp_growth, sum(gdp) AS gdp_total
FROM (
    SELECT 'county', date, household_income, co_unemployment_rate, county_gdp_growth,
           county_gdp_level
    FROM @county_mart AS c
    UNION ALL
    SELECT 'state', date, median_household_income, unemployment_rate, gdp_growth, gdp_in_thousands
    FROM @state_mart AS s
    UNION ALL
    SELECT 'national', date, us_median_household_income, us_unemployment_rate, us_gdp_growth,
           us_gdp_in_thousands
    FROM @national_mart AS n
) AS published (mart, date, income, rate, growth, gdp)
GROUP BY mart, date

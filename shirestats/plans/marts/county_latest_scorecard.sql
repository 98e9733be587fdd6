SELECT fips, indicator, dates[1] AS latest_date, amounts[1] AS latest_value,
       dates[2] AS previous_date, amounts[2] AS previous_value,
       ['down', 'flat', 'up'][sign(amounts[1] - amounts[2]) + 2] AS direction
FROM (
    SELECT fips, indicator, list(date ORDER BY date DESC) AS dates,
           list(amount ORDER BY date DESC) AS amounts
    FROM @county_mart AS c
    UNPIVOT (amount FOR indicator IN (
        county_gdp_growth, co_hsg, household_income, co_percent_in_pov, co_unemployment_rate,
        county_emp_5_yr_rounded, county_pop_change_10_yr_rounded))
    GROUP BY fips, indicator
) AS histories

SELECT *, change(household_income, 1) AS co_hhi_chg
FROM @county_incomes AS i
WHERE year(date) >= 2016
WINDOW w AS (PARTITION BY fips ORDER BY date)
QUALIFY year(date) >= 2017

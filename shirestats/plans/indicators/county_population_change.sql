SELECT *, lag(county_population, 9) OVER w AS county_pop_lag_10yr,
       change(county_population, 9) AS county_pop_change_10_yr_rounded
FROM @county_populations AS p
WINDOW w AS (PARTITION BY fips ORDER BY date)
QUALIFY year(date) >= 2010

SELECT *, change(co_unemployment_rate, 1) AS co_ur_chg
FROM (SELECT fips, date, num_unemployed, clf, pct(num_unemployed, clf) AS co_unemployment_rate
      FROM @county_labour AS l WHERE year(date) >= 2016) AS rates
WINDOW w AS (PARTITION BY fips ORDER BY date)
QUALIFY year(date) >= 2017

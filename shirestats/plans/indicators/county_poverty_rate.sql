SELECT *, change(co_percent_in_pov, 1) AS co_pov_chg
FROM (SELECT *, pct(ppl_pov, county_population) AS co_percent_in_pov
      FROM @county_poverty AS p WHERE year(date) >= 2016) AS rates
WINDOW w AS (PARTITION BY fips ORDER BY date)
QUALIFY year(date) >= 2017

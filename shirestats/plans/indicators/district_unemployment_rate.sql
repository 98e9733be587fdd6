WITH totals AS (
    SELECT state_abbr, district, date, count(*) AS n_counties, sum(num_unemployed) AS jobless,
           if(bool_or(num_unemployed + clf IS NULL), NULL, sum(clf)) AS workers
    FROM @county_labour AS l JOIN @district_counties AS d USING (fips)
    WHERE year(date) >= 2016 GROUP BY ALL)
SELECT *, change(add_ur, 1) AS add_ur_chg
FROM (SELECT * EXCLUDE (jobless, workers), pct(jobless, workers) AS add_ur FROM totals) AS rates
WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)
QUALIFY year(date) >= 2017

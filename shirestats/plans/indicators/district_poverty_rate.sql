WITH totals AS (
    SELECT state_abbr, district, date, count(*) AS n_counties, sum(ppl_pov) AS poor,
           if(bool_or(ppl_pov + county_population IS NULL), NULL, sum(county_population)) AS people
    FROM @county_poverty AS p JOIN @district_counties AS d USING (fips)
    WHERE year(date) >= 2016 GROUP BY ALL)
SELECT *, change(add_percent_in_pov, 1) AS add_pov_chg
FROM (SELECT * EXCLUDE (poor, people), pct(poor, people) AS add_percent_in_pov FROM totals) AS rates
WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)
QUALIFY year(date) >= 2017

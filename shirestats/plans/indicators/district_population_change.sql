SELECT *, change(add_pop, 9) AS add_pop_change_10_yr_rounded
FROM (SELECT state_abbr, district, date, count(*) AS n_counties,
             if(bool_or(county_population IS NULL), NULL, sum(county_population))::BIGINT AS add_pop
      FROM @county_populations AS p JOIN @district_counties AS d USING (fips)
      GROUP BY ALL) AS totals
WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)
QUALIFY year(date) >= 2010

SELECT *, change(add_gdp_level, 1) AS add_gdp_chg
FROM (SELECT state_abbr, district, date, count(*) AS n_counties,
             if(bool_or(gdp IS NULL), NULL, sum(gdp)) AS add_gdp_level
      FROM @area_gdp AS g JOIN @district_counties AS d USING (fips) GROUP BY ALL) AS totals
WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)

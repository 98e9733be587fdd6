SELECT fips, county_name, state_abbr, date, gdp AS county_gdp_level,
       lag(gdp) OVER w AS county_gdp_lag, change(gdp, 1) AS county_gdp_growth
FROM counties JOIN @area_gdp AS g USING (fips)
WINDOW w AS (PARTITION BY fips ORDER BY date)

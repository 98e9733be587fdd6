WITH output AS @area_gdp
SELECT fips, state_abbr, district, date, gdp, prior_gdp,
       100 * gdp / nullif(sum(gdp) OVER d, 0) AS share_pct,
       100 * (gdp - prior_gdp) / nullif(sum(prior_gdp) OVER d, 0) AS contribution_pts
FROM output
JOIN (SELECT fips, yr + 1 AS yr, gdp AS prior_gdp FROM output) AS earlier USING (fips, yr)
JOIN @district_counties AS members USING (fips)
WHERE gdp IS NOT NULL AND prior_gdp IS NOT NULL
WINDOW d AS (PARTITION BY state_abbr, district, date)

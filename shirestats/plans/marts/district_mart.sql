SELECT state_abbr, district, date, count(*) AS n_counties, COLUMNS('^add_')
FROM @county_mart AS c WHERE district IS NOT NULL GROUP BY ALL

WITH complete AS (
    SELECT state_abbr, district, date, num_unemployed AS jobless, clf AS workers
    FROM @county_labour AS l JOIN counties USING (fips)
    LEFT JOIN @district_counties AS d USING (fips, state_abbr)
    WHERE year(date) >= 2017 AND num_unemployed IS NOT NULL AND clf IS NOT NULL
), levels AS (
    SELECT 'district' AS geo_level, * FROM complete WHERE district IS NOT NULL
    UNION ALL SELECT 'state', * REPLACE ('*' AS district) FROM complete
    UNION ALL SELECT 'all', * REPLACE ('*' AS state_abbr, '*' AS district) FROM complete
)
SELECT *, pct(num_unemployed, clf) AS pooled_rate
FROM (SELECT geo_level, state_abbr, district, date, count(*) AS n_counties,
             sum(jobless) AS num_unemployed, sum(workers) AS clf
      FROM levels GROUP BY ALL) AS totals

SELECT * FROM (
    SELECT fips, 'series' AS source, measure, date, amount, fetched_at FROM @county_series AS s
    UNION ALL
    SELECT geoid, 'survey', variable_alias, date, estimate, fetched_at FROM @current_schooling AS v
    UNION ALL
    SELECT fips, 'employment', 'annual_avg_emplvl', date, annual_avg_emplvl, fetched_at
    FROM @total_employment AS e
    UNION ALL
    SELECT fips, 'regional', 'gdp', date, gdp, fetched_at FROM @area_gdp AS g
) AS facts SEMI JOIN counties USING (fips)

SELECT source, fips, raw_name, match_name, county_name, count(*) AS n_rows
FROM (
    SELECT 'survey', geoid, place_name, replace(string_split(place_name, ',')[1], ' County', '')
    FROM survey_estimates
    UNION ALL
    SELECT 'regional', geo_fips, geo_name, geo_name FROM regional_accounts
) AS spellings (source, fips, raw_name, match_name) JOIN counties USING (fips)
WHERE match_name <> county_name
GROUP BY ALL

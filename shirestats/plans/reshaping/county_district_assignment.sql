SELECT fips, county_name, state_abbr, district, entry_id,
       nullif(count(district) OVER (PARTITION BY state_abbr, district), 0) AS district_size,
       abbreviation
FROM counties
LEFT JOIN @district_counties AS d USING (fips, state_abbr)
LEFT JOIN (SELECT DISTINCT * FROM county_abbreviations) AS a USING (state_abbr, county_name)

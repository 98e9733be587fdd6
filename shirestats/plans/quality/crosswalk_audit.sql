SELECT state_abbr, county_name,
       CASE WHEN n_counties = 0 THEN 'unknown_county' WHEN n_entries = 0 THEN 'unmapped'
            WHEN n_counties > 1 THEN 'ambiguous_name' WHEN n_districts > 1 THEN 'several_districts'
            ELSE 'repeated_entry' END AS problem,
       n_counties, n_entries, n_districts
FROM (SELECT state_abbr, county_name, count(DISTINCT fips) AS n_counties,
             count(DISTINCT entry_id) AS n_entries, count(DISTINCT district) AS n_districts
      FROM counties FULL JOIN district_members USING (state_abbr, county_name)
      GROUP BY ALL) AS names
WHERE n_counties <> 1 OR n_entries <> 1

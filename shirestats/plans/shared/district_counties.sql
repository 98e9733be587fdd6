SELECT fips, state_abbr, district, entry_id
FROM counties JOIN district_members USING (state_abbr, county_name)
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY entry_id) = 1

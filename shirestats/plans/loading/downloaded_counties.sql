SELECT DISTINCT ON (fips) fips, county_name, state_abbr
FROM @read_county_list AS parsed
ORDER BY fetched_at DESC, response_id DESC, county_name DESC, state_abbr DESC

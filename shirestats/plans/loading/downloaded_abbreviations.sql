SELECT DISTINCT ON (state_abbr, county_name) state_abbr, county_name, abbreviation
FROM @read_abbreviation_table AS parsed WHERE state_abbr IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, abbreviation DESC

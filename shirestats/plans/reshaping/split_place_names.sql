SELECT DISTINCT geoid, place_name,
       replace(split_part(place_name, ',', 1), ' County', '') AS county_piece,
       string_split(place_name, ',')[2] AS state_piece, place_name LIKE '%,%,%' AS has_extra
FROM survey_estimates WHERE place_name IS NOT NULL

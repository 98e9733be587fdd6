SELECT DISTINCT ON (geoid, data_year, variable_code) * EXCLUDE (variable_alias)
FROM @read_survey_responses AS parsed WHERE geoid IS NOT NULL AND data_year IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, estimate DESC NULLS LAST

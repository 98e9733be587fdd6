SELECT DISTINCT ON (geoid, data_year, variable_code) *
FROM (FROM main.survey_estimates UNION ALL BY NAME FROM @downloaded_schooling AS d) AS f
ORDER BY fetched_at DESC, response_id NULLS FIRST

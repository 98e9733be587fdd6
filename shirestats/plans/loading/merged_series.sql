SELECT DISTINCT ON (series_id, obs_date) *
FROM (FROM main.series_observations UNION ALL BY NAME FROM @downloaded_series AS d) AS f
ORDER BY fetched_at DESC, response_id NULLS FIRST

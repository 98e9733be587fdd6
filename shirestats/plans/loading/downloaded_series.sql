SELECT DISTINCT ON (series_id, obs_date) *
FROM @read_series_responses AS parsed WHERE series_id IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, obs_value DESC NULLS LAST

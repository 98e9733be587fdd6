SELECT * FROM series_observations
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at DESC) = 1

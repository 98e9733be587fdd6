WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY series_id, obs_date, obs_value ORDER BY fetched_at)
        AS island
    FROM (SELECT DISTINCT * FROM series_observations) AS fetches
), versions AS (
    SELECT series_id, obs_date, obs_value, min(fetched_at) AS valid_from, count(*) AS n_fetches
    FROM islands GROUP BY series_id, obs_date, obs_value, island
)
SELECT series_id, obs_date, (row_number() OVER w)::INTEGER AS version_no, obs_value, valid_from,
       lead(valid_from) OVER w AS valid_to, n_fetches
FROM versions WINDOW w AS (PARTITION BY series_id, obs_date ORDER BY valid_from)

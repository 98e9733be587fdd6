SELECT series_id, obs_date, last(o.obs_value ORDER BY o.fetched_at) AS obs_value,
       max(o.fetched_at) AS fetched_at, min(o.fetched_at) AS first_fetched_at
FROM series_observations AS o GROUP BY series_id, obs_date

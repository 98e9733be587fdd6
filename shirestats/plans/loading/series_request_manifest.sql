SELECT fips, measure, series_id, count(DISTINCT obs_date) AS n_dates, max(obs_date) AS last_date,
       max(fetched_at) AS last_fetched_at,
       CASE WHEN series_id IS NULL THEN 'no_id' WHEN n_dates = 0 THEN 'missing' ELSE 'loaded' END
           AS status
FROM @county_series_ids AS i LEFT JOIN series_observations USING (series_id)
GROUP BY fips, measure, series_id

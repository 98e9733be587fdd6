SELECT series_id, obs_date, if(action = 'kept', old_value, new_value) AS obs_value,
       if(action = 'kept', old_at, new_at) AS fetched_at, action
FROM (
    SELECT series_id, obs_date, s.obs_value AS old_value, s.fetched_at AS old_at,
           i.obs_value AS new_value, i.fetched_at AS new_at,
           CASE WHEN s.fetched_at IS NULL THEN 'inserted'
                WHEN i.fetched_at > s.fetched_at THEN 'replaced' ELSE 'kept' END AS action
    FROM @current_series AS s FULL JOIN @downloaded_series AS i USING (series_id, obs_date)
) AS compared

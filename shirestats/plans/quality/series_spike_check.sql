SELECT *, CASE WHEN obs_value > 5 * previous_value AND obs_value > 5 * next_value THEN 'high'
               WHEN 5 * obs_value < previous_value AND 5 * obs_value < next_value THEN 'low'
          END AS direction
FROM (SELECT series_id, obs_date, obs_value,
             lag(obs_value) OVER w AS previous_value, lead(obs_value) OVER w AS next_value
      FROM @current_series AS s WHERE obs_value > 0
      WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)) AS neighbours
WHERE direction IS NOT NULL

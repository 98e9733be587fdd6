SELECT series_id, make_date(year(obs_date), 1, 1) AS date, count(obs_value) AS n_values,
       CASE WHEN count(obs_value) >= CASE frequency WHEN 'm' THEN 12 WHEN 'q' THEN 4 ELSE 1 END
            THEN avg(obs_value) END AS annual_value
FROM @current_series AS s LEFT JOIN source_catalog ON entry_code = series_id
WHERE year(obs_date) >= 2000
GROUP BY series_id, date, frequency

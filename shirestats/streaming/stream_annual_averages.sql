SELECT series_id, make_date(year(obs_date), 1, 1) AS date, count(obs_value) AS n_values,
       avg(obs_value) AS running_mean, if(n_values >= 12, running_mean, NULL) AS annual_value
FROM @current_series AS s JOIN source_catalog ON entry_code = series_id
WHERE frequency = 'm' AND year(obs_date) >= 2000
GROUP BY series_id, date

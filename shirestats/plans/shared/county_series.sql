SELECT fips, state_abbr, measure, obs_date AS date, obs_value AS amount, fetched_at
FROM @county_series_ids AS i JOIN @current_series AS s USING (series_id)
WHERE year(obs_date) >= if(measure = 'population', 2000, 2010)

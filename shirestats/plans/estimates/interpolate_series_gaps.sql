WITH annual AS (
    SELECT series_id, year(obs_date)::INTEGER AS yr, obs_value
    FROM @current_series AS s JOIN source_catalog ON entry_code = series_id
    WHERE frequency = 'a' AND month(obs_date) = 1 AND day(obs_date) = 1
), spans AS (
    SELECT series_id, yr AS year_before, obs_value AS low,
           lead(yr) OVER w AS year_after, lead(obs_value) OVER w AS high
    FROM annual WHERE obs_value IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY yr)
)
SELECT g.series_id, make_date(gap, 1, 1) AS date, year_before, year_after,
       low + (gap - year_before) / (year_after - year_before) * (high - low) AS filled_value,
       a.yr IS NULL AS was_absent
FROM (SELECT *, unnest(range(year_before + 1, year_after)) AS gap FROM spans) AS g
LEFT JOIN annual AS a ON a.series_id = g.series_id AND a.yr = gap

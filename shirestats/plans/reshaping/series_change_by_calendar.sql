WITH annual AS (
    SELECT series_id, obs_date AS date, obs_value
    FROM @current_series AS s JOIN source_catalog ON entry_code = series_id
    WHERE frequency = 'a' AND month(obs_date) = 1 AND day(obs_date) = 1 AND year(obs_date) >= 2000
), paired AS (
    SELECT a.*, p1.obs_value AS back_1, p4.obs_value AS back_4, p9.obs_value AS back_9
    FROM annual AS a
    LEFT JOIN annual AS p1 ON p1.series_id = a.series_id AND year(p1.date) = year(a.date) - 1
    LEFT JOIN annual AS p4 ON p4.series_id = a.series_id AND year(p4.date) = year(a.date) - 4
    LEFT JOIN annual AS p9 ON p9.series_id = a.series_id AND year(p9.date) = year(a.date) - 9
)
SELECT series_id, date, obs_value, change(obs_value, 1) AS row_chg_1,
       change(obs_value, 4) AS row_chg_4, change(obs_value, 9) AS row_chg_9,
       pct(obs_value - back_1, back_1) AS year_chg_1, pct(obs_value - back_4, back_4) AS year_chg_4,
       pct(obs_value - back_9, back_9) AS year_chg_9
FROM paired WINDOW w AS (PARTITION BY series_id ORDER BY date)

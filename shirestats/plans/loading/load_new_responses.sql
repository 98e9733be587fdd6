WITH parsed (feed, response_id, fetched_at, figure) AS (
    SELECT 'series', response_id, fetched_at, [series_id, obs_date::VARCHAR]
    FROM @read_series_responses AS s
    UNION ALL
    SELECT 'employment', response_id, fetched_at,
           [area_fips, own_code::VARCHAR, industry_code, data_year::VARCHAR]
    FROM @read_employment_files AS e
    UNION ALL
    SELECT 'survey', response_id, fetched_at, [geoid, data_year, variable_code]
    FROM @read_survey_responses AS v
    UNION ALL
    SELECT 'regional', response_id, fetched_at, [geo_fips, line_code, time_period]
    FROM @read_regional_accounts AS r
    UNION ALL
    SELECT 'national', response_id, fetched_at, [table_code, line_number, time_period]
    FROM @read_national_accounts AS n
), ranked AS (
    SELECT *, list_count(figure) = len(figure) AS is_figure, rank() OVER (
        PARTITION BY feed, figure ORDER BY fetched_at DESC, response_id DESC) AS place
    FROM parsed
)
SELECT response_id, feed, if(s.fetched_at < '2026-07-16', 1, 2) AS run_no, verdict,
       count(figure) AS n_rows, count(DISTINCT figure) FILTER (is_figure) AS n_figures,
       count(DISTINCT figure) FILTER (is_figure AND place = 1) AS n_current
FROM saved_responses AS s
JOIN @response_triage AS t USING (response_id, feed)
LEFT JOIN ranked USING (response_id, feed)
WHERE feed IN ('series', 'employment', 'survey', 'regional', 'national')
GROUP BY ALL

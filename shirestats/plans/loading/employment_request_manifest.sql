WITH wanted AS (
    SELECT *, format('employment/year={}/qtr=a/industry=10/state={}', data_year, state_abbr)
        AS request_path
    FROM (SELECT state_abbr, unnest(range(2014, 2024))::INTEGER AS data_year FROM states) AS years)
SELECT state_abbr, data_year, request_path, count(response_id) AS n_attempts,
       max(fetched_at) FILTER (http_status = 200 AND length(payload) > 0) AS last_success_at,
       last_success_at IS NULL AS pending
FROM wanted LEFT JOIN saved_responses USING (request_path)
GROUP BY state_abbr, data_year, request_path

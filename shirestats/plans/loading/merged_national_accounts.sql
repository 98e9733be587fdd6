SELECT DISTINCT ON (table_code, line_number, time_period) *
FROM (FROM main.national_accounts UNION ALL BY NAME FROM @downloaded_national_accounts AS d) AS f
ORDER BY fetched_at DESC, response_id NULLS FIRST

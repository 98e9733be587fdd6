SELECT DISTINCT ON (geo_fips, line_code, time_period) *
FROM (FROM main.regional_accounts UNION ALL BY NAME FROM @downloaded_regional_accounts AS d) AS f
ORDER BY fetched_at DESC, response_id NULLS FIRST

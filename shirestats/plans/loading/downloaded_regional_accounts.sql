SELECT DISTINCT ON (geo_fips, line_code, time_period) *
FROM @read_regional_accounts AS parsed WHERE geo_fips || line_code || time_period IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, data_value DESC NULLS LAST

SELECT DISTINCT ON (table_code, line_number, time_period) *
FROM @read_national_accounts AS parsed WHERE table_code || line_number IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, data_value DESC NULLS LAST

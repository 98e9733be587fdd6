SELECT response_id, element ->> 'TableName' AS table_code, element ->> 'LineNumber' AS line_number,
       element ->> 'TimePeriod' AS time_period, element ->> 'METRIC_NAME' AS metric_name,
       unit_mult, data_value, fetched_at
FROM @account_elements AS a WHERE feed = 'national' AND regexp_full_match(time_period, '\d{4}')

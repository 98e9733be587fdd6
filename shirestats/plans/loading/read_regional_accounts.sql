SELECT response_id, element ->> 'Code' AS line_code, element ->> 'GeoFips' AS geo_fips,
       element ->> 'GeoName' AS geo_name, element ->> 'TimePeriod' AS time_period,
       element ->> 'CL_UNIT' AS cl_unit, unit_mult, data_value, fetched_at
FROM @account_elements AS a WHERE feed = 'regional'

SELECT dataset, subject, line, last(unit_mult ORDER BY yr) AS unit_mult,
       max(data_value) FILTER (yr = 2017) AS y2017, max(data_value) FILTER (yr = 2018) AS y2018,
       max(data_value) FILTER (yr = 2019) AS y2019, max(data_value) FILTER (yr = 2020) AS y2020,
       max(data_value) FILTER (yr = 2021) AS y2021, max(data_value) FILTER (yr = 2022) AS y2022,
       max(data_value) FILTER (yr = 2023) AS y2023
FROM (
    SELECT 'regional' AS dataset, geo_fips AS subject, line_code AS line,
           time_period, unit_mult, data_value
    FROM @current_regional_accounts AS r
    UNION ALL
    SELECT 'national', table_code, line_number, time_period, unit_mult, data_value
    FROM @current_national_accounts AS n
) AS accounts JOIN @calendar_years AS y ON year_text = time_period
WHERE yr BETWEEN 2017 AND 2023
GROUP BY dataset, subject, line

SELECT geo_fips, date, data_value AS gdp_level, change(data_value, 1) AS gdp_growth, response_id
FROM @downloaded_regional_accounts AS r JOIN @calendar_years AS y ON year_text = time_period
WHERE line_code = 'CAGDP2-1' AND yr BETWEEN 2017 AND 2023
WINDOW w AS (PARTITION BY geo_fips ORDER BY date)

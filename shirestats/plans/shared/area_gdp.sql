SELECT geo_fips AS fips, yr, date, data_value AS gdp, fetched_at
FROM @current_regional_accounts AS r JOIN @calendar_years AS y ON year_text = time_period
WHERE line_code = 'CAGDP2-1' AND yr BETWEEN 2017 AND 2023

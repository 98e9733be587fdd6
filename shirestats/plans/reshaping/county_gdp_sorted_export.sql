SELECT row_number() OVER (ORDER BY geo_name NULLS LAST, date, fips) AS row_no,
       state_abbr, date, fips, geo_name, cl_unit, data_value
FROM @current_regional_accounts AS r
JOIN counties ON fips = geo_fips
JOIN @calendar_years AS y ON year_text = time_period
WHERE line_code = 'CAGDP2-1' AND yr BETWEEN 2017 AND 2023

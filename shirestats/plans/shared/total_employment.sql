SELECT area_fips AS fips, yr, date, annual_avg_emplvl, fetched_at
FROM @current_employment AS e JOIN @calendar_years AS y ON yr = data_year
WHERE own_code = 0 AND industry_code = '10' AND yr BETWEEN 2014 AND 2023

SELECT response_id, cells[list_position(header, 'area_fips')] AS area_fips,
       try_cast(numbers[list_position(header, 'own_code')] AS INTEGER) AS own_code,
       cells[list_position(header, 'industry_code')] AS industry_code,
       try_cast(numbers[list_position(header, 'year')] AS INTEGER) AS data_year,
       numbers[list_position(header, 'annual_avg_estabs')] AS annual_avg_estabs,
       numbers[list_position(header, 'annual_avg_emplvl')] AS annual_avg_emplvl, fetched_at
FROM @employment_lines AS l

WITH filed AS (
    SELECT try_cast(request.y AS INT) AS data_year, request.q AS qtr, request.i AS industry_code,
           cells[list_position(header, 'area_fips')] AS area_fips,
           try_cast(numbers[list_position(header, 'own_code')] AS INTEGER) AS own_code,
           cells[list_position(header, 'disclosure_code')] AS disclosure_code,
           numbers[list_position(header, 'annual_avg_estabs')] AS annual_avg_estabs,
           numbers[list_position(header, 'annual_avg_emplvl')] AS annual_avg_emplvl,
           numbers[list_position(header, 'annual_avg_wkly_wage')] AS annual_avg_wkly_wage,
           response_id, fetched_at
    FROM (SELECT *, regexp_extract(request_path || '/',
                        '^employment/year=(\d{4})/qtr=([a-z0-9]+)/industry=([0-9-]+)/',
                        ['y', 'q', 'i']) AS request
          FROM @employment_lines AS l) AS placed
)
SELECT DISTINCT ON (data_year, qtr, industry_code, area_fips, own_code) *
FROM filed WHERE data_year IS NOT NULL AND area_fips IS NOT NULL AND own_code IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, annual_avg_emplvl DESC NULLS LAST,
         annual_avg_estabs DESC NULLS LAST, annual_avg_wkly_wage DESC NULLS LAST,
         disclosure_code DESC NULLS LAST

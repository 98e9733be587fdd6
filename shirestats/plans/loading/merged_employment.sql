SELECT DISTINCT ON (area_fips, own_code, industry_code, data_year) *
FROM (FROM main.area_employment UNION ALL BY NAME FROM @downloaded_employment AS d) AS f
ORDER BY fetched_at DESC, response_id NULLS FIRST

SELECT DISTINCT ON (area_fips, own_code, industry_code, data_year) *
FROM @read_employment_files AS parsed
WHERE area_fips || own_code || industry_code || data_year IS NOT NULL
ORDER BY fetched_at DESC, response_id DESC, annual_avg_emplvl DESC NULLS LAST

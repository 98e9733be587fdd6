SELECT * FROM area_employment
QUALIFY row_number() OVER (
    PARTITION BY area_fips, own_code, industry_code, data_year ORDER BY fetched_at DESC) = 1

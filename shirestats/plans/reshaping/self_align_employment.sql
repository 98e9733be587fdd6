WITH panel AS (
    SELECT area_fips, data_year, annual_avg_emplvl FROM area_employment
    WHERE own_code = 0 AND industry_code = '10')
SELECT a.* FROM panel AS a
JOIN panel AS b ON a.area_fips = b.area_fips AND a.data_year = b.data_year
    AND a.annual_avg_emplvl IS NOT DISTINCT FROM b.annual_avg_emplvl

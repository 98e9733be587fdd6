SELECT state_abbr, district, own_code, industry_code, data_year,
       count(annual_avg_emplvl) AS n_reported, count(*) - n_reported AS n_null,
       district_size - count(*) AS n_absent, sum(annual_avg_emplvl)::BIGINT AS partial_total,
       if(n_null = 0, partial_total, NULL) AS strict_total
FROM @current_employment AS e JOIN @county_district_assignment AS d ON fips = area_fips
WHERE district IS NOT NULL
GROUP BY state_abbr, district, district_size, own_code, industry_code, data_year

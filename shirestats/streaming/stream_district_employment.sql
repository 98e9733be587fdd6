SELECT state_abbr, district, own_code, industry_code, data_year, count(*) AS n_counties,
       if(bool_or(annual_avg_emplvl IS NULL), NULL, sum(annual_avg_emplvl))::BIGINT AS add_emp_lvl,
       max(fetched_at) AS updated_at
FROM @current_employment AS e JOIN @district_counties AS d ON fips = area_fips
GROUP BY ALL

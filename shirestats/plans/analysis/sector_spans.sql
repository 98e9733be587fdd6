SELECT area_fips AS fips, industry_code,
       max(annual_avg_emplvl) FILTER (data_year = 2019) AS first_jobs,
       max(annual_avg_emplvl) FILTER (data_year = 2023) AS last_jobs
FROM @current_employment AS e WHERE own_code = 5 AND industry_code <> '10'
GROUP BY ALL HAVING first_jobs IS NOT NULL AND last_jobs IS NOT NULL

SELECT state_abbr, district,
       (row_number() OVER (PARTITION BY state_abbr, district
                           ORDER BY job_gain DESC, industry_code))::INTEGER AS place,
       industry_code, n_counties, jobs_2019, jobs_2023, job_gain
FROM (SELECT state_abbr, district, industry_code, count(*) AS n_counties,
             sum(first_jobs)::BIGINT AS jobs_2019, sum(last_jobs)::BIGINT AS jobs_2023,
             sum(last_jobs - first_jobs)::BIGINT AS job_gain
      FROM @sector_spans AS s JOIN @district_counties AS d USING (fips) GROUP BY ALL) AS sectors
QUALIFY place <= 3

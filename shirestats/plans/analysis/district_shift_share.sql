WITH spans AS @sector_spans,
rates AS (
    SELECT industry_code, last_jobs / first_jobs - 1 AS sector_rate,
           sum(last_jobs) OVER () / sum(first_jobs) OVER () - 1 AS overall_rate
    FROM spans WHERE fips = 'US000' AND first_jobs > 0)
SELECT state_abbr, district, sum(first_jobs)::BIGINT AS base_jobs,
       sum(last_jobs - first_jobs)::BIGINT AS job_gain,
       sum(first_jobs * overall_rate) AS national_effect,
       sum(first_jobs * (sector_rate - overall_rate)) AS industry_effect,
       sum(last_jobs - first_jobs * (1 + sector_rate)) AS local_effect
FROM spans JOIN rates USING (industry_code) JOIN @district_counties AS d USING (fips)
GROUP BY state_abbr, district

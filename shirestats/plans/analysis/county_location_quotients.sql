WITH figures AS (
    SELECT area_fips AS fips, industry_code, annual_avg_emplvl AS jobs
    FROM @current_employment AS e WHERE own_code = 5 AND data_year = 2023
), shares AS (
    SELECT s.*, s.jobs / nullif(t.jobs, 0) AS share
    FROM figures AS s LEFT JOIN figures AS t ON t.fips = s.fips AND t.industry_code = '10'
    WHERE s.industry_code <> '10' AND s.jobs IS NOT NULL
)
SELECT c.fips, c.industry_code, c.jobs, 100 * c.share AS county_share_pct,
       100 * n.share AS nation_share_pct, c.share / nullif(n.share, 0) AS location_quotient
FROM shares AS c JOIN counties USING (fips)
LEFT JOIN shares AS n ON n.fips = 'US000' AND n.industry_code = c.industry_code

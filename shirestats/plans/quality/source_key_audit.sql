WITH fetches (table_name, period, figure, amount, fetched_at) AS (
    SELECT 'series_observations', year(obs_date)::VARCHAR, [series_id, obs_date::VARCHAR],
           obs_value, fetched_at FROM series_observations
    UNION ALL
    SELECT 'area_employment', data_year::VARCHAR, [area_fips, own_code::VARCHAR, industry_code],
           annual_avg_emplvl, fetched_at FROM area_employment
    UNION ALL
    SELECT 'survey_estimates', data_year, [geoid, variable_code], estimate, fetched_at
    FROM survey_estimates
    UNION ALL
    SELECT 'regional_accounts', time_period, [geo_fips, line_code], data_value, fetched_at
    FROM regional_accounts
    UNION ALL
    SELECT 'national_accounts', time_period, [table_code, line_number], data_value, fetched_at
    FROM national_accounts
), figures AS (
    SELECT table_name, period, count(*) AS n, count(DISTINCT fetched_at) AS n_times,
           count(DISTINCT [amount]) AS n_values, last(amount ORDER BY fetched_at) AS newest
    FROM fetches GROUP BY table_name, period, figure
)
SELECT table_name, period, sum(n)::BIGINT AS n_rows, count(*) AS n_figures,
       (sum(n) - sum(n_times))::BIGINT AS n_copies, count(*) FILTER (n_times > 1) AS n_refetched,
       count(*) FILTER (n_values > 1) AS n_conflicting, count(*) - count(newest) AS n_missing
FROM figures GROUP BY table_name, period

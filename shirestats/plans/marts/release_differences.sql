WITH earlier AS (
    WITH series_observations AS (FROM main.series_observations WHERE fetched_at < '2026-01-01'),
         survey_estimates AS (FROM main.survey_estimates WHERE fetched_at < '2026-01-01'),
         area_employment AS (FROM main.area_employment WHERE fetched_at < '2026-01-01'),
         regional_accounts AS (FROM main.regional_accounts WHERE fetched_at < '2026-01-01'),
         national_accounts AS (FROM main.national_accounts WHERE fetched_at < '2026-01-01')
    SELECT * FROM @published_figures AS f
)
SELECT mart, state_abbr, geo_id, date, column_name, e.amount AS old_value, l.amount AS new_value,
       CASE WHEN e.amount IS NULL THEN 'added' WHEN l.amount IS NULL THEN 'removed'
            ELSE 'revised' END AS change
FROM earlier AS e
FULL JOIN @published_figures AS l USING (mart, state_abbr, geo_id, date, column_name)
WHERE e.amount IS NULL OR l.amount IS NULL
   OR abs(e.amount - l.amount) > 1e-9 * greatest(abs(e.amount), abs(l.amount))

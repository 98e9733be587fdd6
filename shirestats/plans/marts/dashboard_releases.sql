WITH first_release AS (
    WITH series_observations AS (FROM main.series_observations WHERE fetched_at < '2025-01-01'),
         survey_estimates AS (FROM main.survey_estimates WHERE fetched_at < '2025-01-01'),
         area_employment AS (FROM main.area_employment WHERE fetched_at < '2025-01-01'),
         regional_accounts AS (FROM main.regional_accounts WHERE fetched_at < '2025-01-01'),
         national_accounts AS (FROM main.national_accounts WHERE fetched_at < '2025-01-01')
    SELECT 1 AS made, * FROM @published_cells AS p
), second_release AS (
    WITH series_observations AS (FROM main.series_observations WHERE fetched_at < '2026-01-01'),
         survey_estimates AS (FROM main.survey_estimates WHERE fetched_at < '2026-01-01'),
         area_employment AS (FROM main.area_employment WHERE fetched_at < '2026-01-01'),
         regional_accounts AS (FROM main.regional_accounts WHERE fetched_at < '2026-01-01'),
         national_accounts AS (FROM main.national_accounts WHERE fetched_at < '2026-01-01')
    SELECT 2 AS made, * FROM @published_cells AS p
), releases AS (
    FROM first_release UNION ALL FROM second_release
    UNION ALL SELECT 3, * FROM @published_cells AS p
), paired AS (
    SELECT switch_no, mart, state_abbr, date, release_no, area,
           any_value(cells) FILTER (made = earlier) AS was,
           any_value(cells) FILTER (made = release_no) AS became
    FROM (VALUES (1, 0, 1), (2, 1, 2), (3, 2, 1), (4, 1, 3)) AS s (switch_no, earlier, release_no)
    JOIN releases ON made IN (earlier, release_no)
    GROUP BY ALL
)
SELECT switch_no, mart, state_abbr, date, release_no, count(became) AS n_rows,
       count(*) - count(was) AS n_added, count(*) - count(became) AS n_removed,
       sum(len([i FOR i IN range(1, 44) IF (was[i] IS NULL) <> (became[i] IS NULL)
                OR abs(was[i] - became[i]) > 1e-9 * greatest(abs(was[i]), abs(became[i]))]))::BIGINT
           AS n_changed_values
FROM paired GROUP BY switch_no, mart, state_abbr, date, release_no

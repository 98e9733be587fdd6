SELECT *, lag(national_rank) OVER (PARTITION BY fips ORDER BY date) - national_rank AS places_gained
FROM (
    SELECT fips, state_abbr, date, household_income,
           rank() OVER (PARTITION BY state_abbr, date ORDER BY household_income DESC) AS state_rank,
           rank() OVER (PARTITION BY date ORDER BY household_income DESC) AS national_rank,
           count(*) OVER (PARTITION BY date) AS n_ranked
    FROM @county_incomes AS i JOIN counties USING (fips)
    WHERE year(date) >= 2017 AND household_income IS NOT NULL
) AS ranked

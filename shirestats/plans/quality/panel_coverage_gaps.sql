WITH expected AS (
    SELECT fips, measure, unnest(range(2017, 2024))::INTEGER AS yr
    FROM (SELECT fips, unnest(['household_income', 'num_unemployed', 'clf', 'ppl_pov', 'population',
                               'employment', 'gdp']) AS measure FROM counties) AS measures
), facts AS (
    SELECT fips, if(source = 'employment', source, measure) AS measure, date, amount
    FROM @county_facts_long AS f
), missing AS (
    SELECT e.*, f.date, yr - row_number() OVER (PARTITION BY e.fips, e.measure ORDER BY yr) AS run
    FROM expected AS e
    LEFT JOIN facts AS f
        ON f.fips = e.fips AND f.measure = e.measure AND f.date = make_date(yr, 1, 1)
    WHERE amount IS NULL
)
SELECT fips, measure, min(yr) AS first_year, max(yr) AS last_year, count(date) AS n_null
FROM missing GROUP BY fips, measure, run

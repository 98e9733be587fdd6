SELECT geoid, date, variable_alias, starts_with(variable_alias, 'pop_') AS counts_adults,
       estimate, moe, fetched_at
FROM survey_estimates
JOIN @schooling_variables AS v USING (variable_code)
JOIN @calendar_years AS y ON year_text = data_year
WHERE yr BETWEEN 2015 AND 2023
QUALIFY row_number() OVER (PARTITION BY geoid, date, variable_alias ORDER BY fetched_at DESC) = 1

WITH output AS @area_gdp,
state_figures AS (
    SELECT state_abbr, date,
           gdp * 1000 / nullif(round_even(obs_value * 1000, 0), 0) AS state_gdp_per_capita
    FROM states JOIN output ON fips = state_fips
    JOIN @current_series AS s ON series_id = state_abbr || 'POP' AND obs_date = date)
SELECT fips, date, county_population,
       gdp * 1000 / nullif(county_population, 0) AS gdp_per_capita, state_gdp_per_capita,
       100 * gdp_per_capita / nullif(state_gdp_per_capita, 0) AS index_to_state
FROM output JOIN counties USING (fips)
LEFT JOIN @county_populations AS p USING (fips, date)
LEFT JOIN state_figures USING (state_abbr, date)

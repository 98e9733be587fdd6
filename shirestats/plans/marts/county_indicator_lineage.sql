WITH series_observations AS @merged_series,
     survey_estimates AS @merged_schooling,
     area_employment AS @merged_employment,
     regional_accounts AS @merged_regional_accounts,
figures (fips, measure, source_date, source_value, fetched_at, response_id) AS (
    SELECT fips, measure, obs_date, obs_value, fetched_at, response_id
    FROM @county_series_ids AS i JOIN series_observations USING (series_id)
    UNION ALL
    SELECT geoid, variable_alias, date, estimate, fetched_at, response_id
    FROM survey_estimates JOIN @schooling_variables AS v USING (variable_code)
    JOIN @calendar_years AS y ON year_text = data_year
    UNION ALL
    SELECT area_fips, 'annual_avg_emplvl', date, annual_avg_emplvl, fetched_at, response_id
    FROM area_employment JOIN @calendar_years AS y ON yr = data_year
    WHERE own_code = 0 AND industry_code = '10'
    UNION ALL
    SELECT geo_fips, 'gdp', date, data_value, fetched_at, response_id
    FROM regional_accounts JOIN @calendar_years AS y ON year_text = time_period
    WHERE line_code = 'CAGDP2-1'
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY fips, measure ORDER BY source_date) AS place
    FROM figures
), operands (indicator, measure, rows_back) AS (
    VALUES ('income', 'household_income', 0),
           ('poverty', 'ppl_pov', 0), ('poverty', 'population', 0),
           ('unemployment', 'num_unemployed', 0), ('unemployment', 'clf', 0),
           ('gdp_growth', 'gdp', 0), ('gdp_growth', 'gdp', 1),
           ('employment_change', 'annual_avg_emplvl', 0),
           ('employment_change', 'annual_avg_emplvl', 4),
           ('population_change', 'population', 0), ('population_change', 'population', 9)
    UNION ALL
    SELECT 'education', variable_alias, 0 FROM @schooling_variables AS v
), published AS (
    SELECT fips, date,
           unnest(['gdp_growth', 'education', 'income', 'poverty', 'unemployment',
                   'employment_change', 'population_change']) AS indicator,
           unnest([county_gdp_growth, co_hsg, household_income, co_percent_in_pov,
                   co_unemployment_rate, county_emp_5_yr_rounded, county_pop_change_10_yr_rounded])
               AS published_value
    FROM @county_mart AS c
)
SELECT p.fips, date, indicator, published_value, used.measure, used.source_date, used.source_value,
       used.fetched_at, used.response_id
FROM published AS p JOIN operands AS o USING (indicator)
JOIN numbered AS own ON own.fips = p.fips AND own.measure = o.measure AND own.source_date = date
JOIN numbered AS used
    ON used.fips = p.fips AND used.measure = o.measure AND used.place = own.place - rows_back
WHERE published_value IS NOT NULL

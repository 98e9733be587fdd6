WITH aligned AS (
    SELECT *,
           pct(num_unemployed, clf) AS co_unemployment_rate,
           pct(ppl_pov, county_population) AS co_percent_in_pov,
           pct(total_hsg, total_18up_pop) AS co_hsg
    FROM @county_incomes AS income
    FULL JOIN @county_labour AS labour USING (fips, date)
    FULL JOIN (SELECT fips, date, amount AS ppl_pov FROM @county_series AS s
               WHERE measure = 'ppl_pov') AS poverty USING (fips, date)
    FULL JOIN @county_population_change AS population USING (fips, date)
    FULL JOIN @schooling_totals AS schooling USING (fips, date)
    FULL JOIN @county_employment_change AS employment USING (fips, date)
    FULL JOIN (SELECT * EXCLUDE (county_name, state_abbr) FROM @county_gdp_growth AS g) AS gdp
        USING (fips, date)
    JOIN counties USING (fips)
    LEFT JOIN @district_counties AS members USING (fips, state_abbr)
), county_rows AS (
    SELECT *,
           change(household_income, 1) AS co_hhi_chg, change(co_unemployment_rate, 1) AS co_ur_chg,
           change(co_percent_in_pov, 1) AS co_pov_chg, change(co_hsg, 1) AS co_hsg_chg
    FROM aligned WHERE year(date) >= 2016
    WINDOW w AS (PARTITION BY fips ORDER BY date)
), sums AS (
    SELECT state_abbr, district, date,
           if(bool_or(household_income IS NULL), NULL, round_even(avg(household_income), 0))
               AS add_hhi,
           if(bool_or(annual_avg_emplvl IS NULL), NULL, sum(annual_avg_emplvl))::BIGINT
               AS add_emp_lvl,
           if(bool_or(county_gdp_level IS NULL), NULL, sum(county_gdp_level)) AS add_gdp_level,
           if(bool_or(total_hsg IS NULL), NULL, sum(total_hsg)) AS add_total_hsg,
           if(bool_or(total_18up_pop IS NULL), NULL, sum(total_18up_pop)) AS add_total_18up,
           if(bool_or(num_unemployed IS NULL), NULL, sum(num_unemployed)) AS jobless,
           if(bool_or(clf IS NULL), NULL, sum(clf)) AS workers,
           if(bool_or(ppl_pov IS NULL), NULL, sum(ppl_pov)) AS poor,
           if(bool_or(county_population IS NULL), NULL, sum(county_population)) AS people
    FROM aligned WHERE district IS NOT NULL GROUP BY ALL
), district_levels AS (
    SELECT *, pct(jobless, workers) AS add_ur, pct(poor, people) AS add_percent_in_pov,
           pct(add_total_hsg, add_total_18up) AS add_hsg, change(add_emp_lvl, 4) AS add_emp_chg_5_yr
    FROM sums
    WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)
), district_rows AS (
    SELECT *, change(add_hhi, 1) AS add_hhi_chg, change(add_ur, 1) AS add_ur_chg,
           change(add_percent_in_pov, 1) AS add_pov_chg, change(add_hsg, 1) AS add_hsg_chg,
           change(add_gdp_level, 1) AS add_gdp_chg
    FROM district_levels WHERE year(date) >= 2016
    WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)
)
SELECT date, county_name, district, fips, state_abbr, household_income, num_unemployed, clf,
       ppl_pov, county_population, county_pop_change_10_yr_rounded, county_pop_lag_10yr, add_pop,
       add_pop_change_10_yr_rounded, total_hsg, total_18up_pop, county_emp_5_yr_rounded,
       annual_avg_emplvl, county_emp_lag_5yr, add_emp_lvl, add_emp_chg_5_yr, county_gdp_level,
       county_gdp_growth, county_gdp_lag, co_unemployment_rate, co_percent_in_pov, co_hsg,
       co_hhi_chg, co_ur_chg, co_pov_chg, co_hsg_chg, add_hhi, add_ur, add_percent_in_pov,
       add_total_hsg, add_total_18up, add_hsg, add_gdp_level, add_hhi_chg, add_ur_chg, add_pov_chg,
       add_hsg_chg, add_gdp_chg
FROM county_rows
LEFT JOIN district_rows USING (state_abbr, district, date)
LEFT JOIN @district_population_change AS residents USING (state_abbr, district, date)
WHERE year(date) >= 2017

SELECT state_abbr, district, date, count(*) AS n_counties, avg(household_income) AS mean_income,
       sum(household_income * county_population) / sum(county_population) AS weighted_income,
       median(household_income) AS median_income,
       min(household_income) AS min_income, max(household_income) AS max_income
FROM @county_incomes AS i
JOIN @county_populations AS p USING (fips, date) JOIN @district_counties AS d USING (fips)
WHERE year(date) >= 2017 AND household_income IS NOT NULL AND county_population > 0
GROUP BY ALL

SELECT *, change(add_hhi, 1) AS add_hhi_chg
FROM (SELECT state_abbr, district, date, count(*) AS n_counties,
             if(bool_or(household_income IS NULL), NULL, round_even(avg(household_income), 0))
                 AS add_hhi
      FROM @county_incomes AS i JOIN @district_counties AS d USING (fips)
      WHERE year(date) >= 2016 GROUP BY ALL) AS means
WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)
QUALIFY year(date) >= 2017

SELECT *, change(add_emp_lvl, 4) AS add_emp_chg_5_yr
FROM (SELECT state_abbr, district, date, count(*) AS n_counties,
             if(bool_or(annual_avg_emplvl IS NULL), NULL, sum(annual_avg_emplvl))::BIGINT
                 AS add_emp_lvl
      FROM @total_employment AS e JOIN @district_counties AS d USING (fips) GROUP BY ALL) AS totals
WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)

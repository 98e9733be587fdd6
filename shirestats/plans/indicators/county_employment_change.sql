SELECT fips, date, annual_avg_emplvl,
       lag(annual_avg_emplvl, 4) OVER w AS county_emp_lag_5yr,
       change(annual_avg_emplvl, 4) AS county_emp_5_yr_rounded,
       annual_avg_emplvl - lag(annual_avg_emplvl) OVER w AS emp_chg
FROM @total_employment AS e SEMI JOIN counties USING (fips)
WINDOW w AS (PARTITION BY fips ORDER BY date)

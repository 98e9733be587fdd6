WITH yearly AS (
    SELECT make_date(year(obs_date), 1, 1) AS date,
           avg(obs_value) FILTER (series_id = 'MEHOINUSA646N') AS hhi,
           avg(obs_value) FILTER (series_id = 'PPAAUS00000A156NCEN') AS pov,
           CASE WHEN count(obs_value) FILTER (series_id = 'UNRATE') >= 12
                THEN avg(obs_value) FILTER (series_id = 'UNRATE') END AS ur,
           CASE WHEN count(obs_value) FILTER (series_id = 'POPTHM') >= 12
                THEN avg(obs_value) FILTER (series_id = 'POPTHM') END AS pop
    FROM @current_series AS s
    WHERE series_id IN ('MEHOINUSA646N', 'PPAAUS00000A156NCEN', 'UNRATE', 'POPTHM')
      AND year(obs_date) >= 2000
    GROUP BY ALL
), series AS (
    SELECT *, change(pop, 9) AS pop_chg, change(hhi, 1) AS us_hhi_chg,
           change(ur, 1) AS us_ur_chg, change(pov, 1) AS us_pov_chg
    FROM yearly WINDOW w AS (ORDER BY date)
), schooling AS (
    SELECT date, total_hsg, total_18up_pop, total_hsg / nullif(total_18up_pop, 0) * 100 AS us_hsg
    FROM @schooling_totals AS s WHERE fips = '1'
), employment AS (
    SELECT date, change(annual_avg_emplvl, 4) AS us_employment_change_5_yr
    FROM @total_employment AS e WHERE fips = 'US000' WINDOW w AS (ORDER BY date)
), output AS (
    SELECT date, data_value AS us_gdp_in_thousands, change(data_value, 1) AS us_gdp_growth
    FROM @current_national_accounts AS n JOIN @calendar_years AS y ON year_text = time_period
    WHERE table_code = 'T10105' AND line_number = '1' AND yr BETWEEN 2017 AND 2023
    WINDOW w AS (ORDER BY date)
)
SELECT date, 'United States' AS name, hhi AS us_median_household_income,
       ur AS us_unemployment_rate, pov AS us_poverty_rate, pop_chg AS us_population_change_10_yr,
       us_hhi_chg, us_ur_chg, us_pov_chg, total_hsg, total_18up_pop, us_hsg,
       us_employment_change_5_yr, us_gdp_in_thousands, us_gdp_growth,
       change(us_hsg, 1) AS us_hsg_chg
FROM series
FULL JOIN schooling USING (date) FULL JOIN employment USING (date) FULL JOIN output USING (date)
WINDOW w AS (ORDER BY date)
QUALIFY year(date) >= 2017

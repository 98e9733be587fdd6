WITH ids AS (
    SELECT state_abbr, unnest(['hhi', 'ur', 'pov', 'hsg', 'pop']) AS measure,
           unnest(['MEHOINUS' || state_abbr || 'A646N',
                   'LAUST' || state_code || '0000000000003A',
                   'PPAA' || state_abbr || state_fips || 'A156NCEN',
                   'GCT1501' || state_abbr,
                   state_abbr || 'POP']) AS series_id
    FROM states
), yearly AS (
    SELECT state_abbr, make_date(year(obs_date), 1, 1) AS date,
           avg(obs_value) FILTER (measure = 'hhi') AS hhi,
           avg(obs_value) FILTER (measure = 'ur') AS ur,
           avg(obs_value) FILTER (measure = 'pov') AS pov,
           avg(obs_value) FILTER (measure = 'hsg') AS hsg,
           avg(obs_value) FILTER (measure = 'pop') AS pop
    FROM ids JOIN @current_series AS s USING (series_id)
    WHERE year(obs_date) >= 2000 GROUP BY ALL
), series AS (
    SELECT state_abbr, date, hhi AS median_household_income, ur AS unemployment_rate,
           pov AS poverty_rate, hsg AS high_school_graduation_rate,
           change(pop, 9) AS population_change_10_yr, change(hhi, 1) AS st_hhi_chg,
           change(ur, 1) AS st_ur_chg, change(pov, 1) AS st_pov_chg, change(hsg, 1) AS st_hsg_chg
    FROM yearly WINDOW w AS (PARTITION BY state_abbr ORDER BY date)
), employment AS (
    SELECT state_abbr, date, annual_avg_emplvl AS avg_employment,
           change(annual_avg_emplvl, 4) AS employment_change_5_yr
    FROM states JOIN @total_employment AS e ON fips = state_fips
    WINDOW w AS (PARTITION BY state_abbr ORDER BY date)
), output AS (
    SELECT state_abbr, date, gdp AS gdp_in_thousands, change(gdp, 1) AS gdp_growth
    FROM states JOIN @area_gdp AS g ON fips = state_fips
    WINDOW w AS (PARTITION BY state_abbr ORDER BY date)
), aligned AS (
    SELECT * FROM series
    FULL JOIN employment USING (state_abbr, date)
    FULL JOIN output USING (state_abbr, date)
)
SELECT state_abbr, date, state_name AS geo, aligned.* EXCLUDE (state_abbr, date)
FROM aligned JOIN states USING (state_abbr)
WHERE year(date) >= 2017

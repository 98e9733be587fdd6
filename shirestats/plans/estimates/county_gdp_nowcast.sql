WITH levels AS (
    SELECT fips, yr, gdp, jobs
    FROM (SELECT geo_fips AS fips, yr, data_value AS gdp
          FROM @current_regional_accounts AS r JOIN @calendar_years AS y ON year_text = time_period
          WHERE line_code = 'CAGDP2-1') AS output
    FULL JOIN (SELECT area_fips AS fips, data_year AS yr, annual_avg_emplvl AS jobs
               FROM @current_employment AS e WHERE own_code = 0 AND industry_code = '10') AS work
        USING (fips, yr)
    JOIN counties USING (fips)
), growths AS (
    SELECT a.fips, a.yr, a.gdp, b.gdp AS prior_gdp,
           ln(CASE WHEN a.gdp > 0 AND b.gdp > 0 THEN a.gdp / b.gdp END) AS g,
           ln(CASE WHEN a.jobs > 0 AND b.jobs > 0 THEN a.jobs / b.jobs END) AS e
    FROM levels AS a JOIN levels AS b ON a.fips = b.fips AND a.yr = b.yr + 1
), fit AS (
    SELECT if(count(DISTINCT e) > 1, regr_intercept(g, e), NULL) AS intercept,
           if(count(DISTINCT e) > 1, regr_slope(g, e), NULL) AS slope
    FROM growths WHERE yr BETWEEN 2018 AND 2023 AND g IS NOT NULL
)
SELECT fips, prior_gdp AS gdp_2023, intercept, slope,
       prior_gdp * exp(intercept + slope * e) AS predicted_gdp, gdp AS actual_gdp
FROM (SELECT *, (SELECT intercept FROM fit) AS intercept, (SELECT slope FROM fit) AS slope
      FROM growths) AS fitted
WHERE yr = 2024 AND prior_gdp > 0 AND e IS NOT NULL

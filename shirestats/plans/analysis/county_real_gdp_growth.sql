WITH prices AS (
    SELECT date, 100 * max(data_value) FILTER (table_code = 'T10105')
                 / nullif(max(data_value) FILTER (table_code = 'T10106'), 0) AS price_index
    FROM @current_national_accounts AS n JOIN @calendar_years AS y ON year_text = time_period
    WHERE line_number = '1' GROUP BY date)
SELECT *, change(gdp, 1) AS gdp_growth, change(real_gdp, 1) AS real_gdp_growth
FROM (SELECT fips, date, gdp, price_index, 100 * gdp / nullif(price_index, 0) AS real_gdp
      FROM @area_gdp AS g JOIN counties USING (fips) LEFT JOIN prices USING (date)) AS levels
WINDOW w AS (PARTITION BY fips ORDER BY date)

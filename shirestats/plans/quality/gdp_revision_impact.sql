WITH releases AS (
    SELECT fips, date, count(DISTINCT fetched_at) AS n_fetches,
           first(data_value ORDER BY fetched_at) AS first_level,
           last(data_value ORDER BY fetched_at) AS latest_level
    FROM regional_accounts
    JOIN counties ON fips = geo_fips JOIN @calendar_years AS y ON year_text = time_period
    WHERE line_code = 'CAGDP2-1' AND yr BETWEEN 2017 AND 2023 GROUP BY fips, date)
SELECT *, coalesce(first_growth * latest_growth < 0, false) AS sign_flipped
FROM (SELECT *, change(first_level, 1) AS first_growth, change(latest_level, 1) AS latest_growth
      FROM releases WINDOW w AS (PARTITION BY fips ORDER BY date)) AS growths

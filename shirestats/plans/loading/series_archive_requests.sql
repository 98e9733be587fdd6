WITH requests (geo_level, series_id, first_year) AS (
    SELECT 'county', series_id, if(measure = 'population', 2000, 2010) FROM @county_series_ids AS i
    UNION
    SELECT 'state', unnest(['MEHOINUS' || state_abbr || 'A646N',
                            'LAUST' || state_code || '0000000000003A',
                            'PPAA' || state_abbr || state_fips || 'A156NCEN',
                            'GCT1501' || state_abbr, state_abbr || 'POP']), 2000
    FROM states
    UNION
    SELECT 'national', unnest(['MEHOINUSA646N', 'UNRATE', 'PPAAUS00000A156NCEN', 'POPTHM']), 2000
), found AS (
    SELECT *, if(geo_level = 'county', obs_date, make_date(year(obs_date), 1, 1)) AS date
    FROM requests JOIN @downloaded_series AS d USING (series_id)
    WHERE year(obs_date) >= first_year
)
SELECT geo_level, series_id, date, count(obs_value) AS n_values,
       if(series_id IN ('UNRATE', 'POPTHM') AND count(obs_value) < 12, NULL, avg(obs_value))
           AS obs_value
FROM found GROUP BY geo_level, series_id, date

SELECT 'county' AS mart, * FROM (
    UNPIVOT (SELECT state_abbr, fips AS geo_id, date,
                    COLUMNS(* EXCLUDE (date, county_name, district, fips, state_abbr))::DOUBLE
             FROM @county_mart AS c)
    ON COLUMNS(* EXCLUDE (state_abbr, geo_id, date)) INTO NAME column_name VALUE amount)
UNION ALL
SELECT 'state', * FROM (
    UNPIVOT (SELECT state_abbr, state_abbr AS geo_id, date,
                    COLUMNS(* EXCLUDE (state_abbr, date, geo))::DOUBLE
             FROM @state_mart AS s)
    ON COLUMNS(* EXCLUDE (state_abbr, geo_id, date)) INTO NAME column_name VALUE amount)
UNION ALL
SELECT 'national', * FROM (
    UNPIVOT (SELECT 'US' AS state_abbr, 'US' AS geo_id, date,
                    COLUMNS(* EXCLUDE (date, name))::DOUBLE
             FROM @national_mart AS n)
    ON COLUMNS(* EXCLUDE (state_abbr, geo_id, date)) INTO NAME column_name VALUE amount)

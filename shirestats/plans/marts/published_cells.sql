SELECT 'county' AS mart, state_abbr, fips AS area, date,
       list_value(*COLUMNS(* EXCLUDE (date, county_name, district, fips, state_abbr))) AS cells
FROM @county_mart AS c
UNION ALL
SELECT 'state', state_abbr, state_abbr, date,
       list_value(*COLUMNS(* EXCLUDE (state_abbr, date, geo)))
FROM @state_mart AS s
UNION ALL
SELECT 'national', 'US', 'US', date, list_value(*COLUMNS(* EXCLUDE (date, name)))
FROM @national_mart AS n

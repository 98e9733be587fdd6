FROM (SELECT DISTINCT state_abbr, district, date, COLUMNS('^add_')::DOUBLE
      FROM @county_mart AS c WHERE district IS NOT NULL) AS districts
UNPIVOT (amount FOR column_name IN (COLUMNS('^add_')))

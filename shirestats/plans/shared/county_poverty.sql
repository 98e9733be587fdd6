SELECT fips, date, ppl_pov, county_population
FROM (SELECT fips, date, amount AS ppl_pov FROM @county_series AS s WHERE measure = 'ppl_pov') AS a
FULL JOIN @county_populations AS p USING (fips, date)

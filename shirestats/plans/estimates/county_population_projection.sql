SELECT fips, count(*) AS n_years, exp(regr_slope(size, yr)) AS growth_factor,
       exp(regr_intercept(size, yr) + regr_slope(size, yr) * 2030) AS projected_2030
FROM (SELECT fips, yr, ln(county_population) AS size
      FROM @county_populations AS p JOIN @calendar_years AS y USING (date)
      WHERE county_population > 0 AND yr BETWEEN 2014 AND 2023) AS points
GROUP BY fips HAVING count(*) >= 3

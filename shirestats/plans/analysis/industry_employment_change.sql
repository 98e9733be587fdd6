SELECT *, max(change_5yr) FILTER (area_fips = 'US000')
              OVER (PARTITION BY own_code, industry_code, data_year) AS nation_change_5yr
FROM (SELECT area_fips, own_code, industry_code, data_year, annual_avg_emplvl,
             lag(annual_avg_emplvl, 4) OVER w AS lag_5yr, change(annual_avg_emplvl, 4) AS change_5yr
      FROM @current_employment AS e WHERE data_year BETWEEN 2014 AND 2023
      WINDOW w AS (PARTITION BY area_fips, own_code, industry_code ORDER BY data_year)) AS changes

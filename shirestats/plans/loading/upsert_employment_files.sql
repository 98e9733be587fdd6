SELECT area_fips, own_code, industry_code, data_year, s.annual_avg_emplvl AS old_level,
       if(i.fetched_at <= s.fetched_at, s.annual_avg_emplvl, i.annual_avg_emplvl) AS new_level,
       CASE WHEN s.fetched_at IS NULL THEN 'inserted'
            WHEN i.fetched_at <= s.fetched_at THEN 'stale'
            WHEN i.annual_avg_emplvl IS DISTINCT FROM s.annual_avg_emplvl THEN 'revised'
            ELSE 'confirmed' END AS action
FROM @downloaded_employment AS i
LEFT JOIN @current_employment AS s USING (area_fips, own_code, industry_code, data_year)

SELECT state_abbr, fips AS area_fips, yr AS data_year, annual_avg_emplvl,
       fips IN (SELECT fips FROM counties) AS is_listed
FROM @total_employment AS e
JOIN states ON try_cast(fips AS BIGINT) BETWEEN county_lo AND county_hi
WHERE regexp_full_match(fips, '[0-9]{1,18}')

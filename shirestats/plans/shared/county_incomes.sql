SELECT fips, date, amount AS household_income FROM @county_series AS s
WHERE measure = 'household_income'

SELECT fips, date, round_even(amount * 1000, 0)::BIGINT AS county_population
FROM @county_series AS s WHERE measure = 'population'

SELECT fips, date,
       max(amount) FILTER (measure = 'num_unemployed') AS num_unemployed,
       max(amount) FILTER (measure = 'clf') AS clf,
       max(fetched_at) AS updated_at
FROM @county_series AS s WHERE measure IN ('num_unemployed', 'clf')
GROUP BY fips, date

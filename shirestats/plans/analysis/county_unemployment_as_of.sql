SELECT *, pct(num_unemployed, clf) AS co_unemployment_rate
FROM (
    SELECT as_of_year, fips, obs_date AS date,
           last(obs_value ORDER BY fetched_at) FILTER (measure = 'num_unemployed')
               AS num_unemployed,
           last(obs_value ORDER BY fetched_at) FILTER (measure = 'clf') AS clf
    FROM series_observations JOIN @county_series_ids AS i USING (series_id)
    JOIN (SELECT DISTINCT year(fetched_at)::INTEGER AS as_of_year FROM series_observations) AS years
        ON year(fetched_at) <= as_of_year
    WHERE measure IN ('num_unemployed', 'clf') AND year(obs_date) >= 2017
    GROUP BY as_of_year, fips, obs_date
) AS known

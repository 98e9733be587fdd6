SELECT geoid AS fips, date,
       CASE WHEN count(estimate) FILTER (NOT counts_adults) = 8
            THEN sum(estimate) FILTER (NOT counts_adults) END AS total_hsg,
       CASE WHEN count(estimate) FILTER (counts_adults) = 2
            THEN sum(estimate) FILTER (counts_adults) END AS total_18up_pop
FROM @current_schooling AS s
GROUP BY geoid, date

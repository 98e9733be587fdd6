WITH margins AS (
    SELECT geoid, date,
           sum(coalesce(moe, 0) ^ 2) FILTER (NOT counts_adults) AS mn2,
           sum(coalesce(moe, 0) ^ 2) FILTER (counts_adults) AS md2,
           sum(estimate) FILTER (counts_adults) AS d,
           sum(estimate) FILTER (NOT counts_adults) / d AS r
    FROM @current_schooling AS s GROUP BY geoid, date HAVING count(estimate) = 10 AND d > 0)
SELECT geoid, date, 100 * r AS hsg_rate, sqrt(mn2) AS total_hsg_moe, sqrt(md2) AS total_18up_moe,
       100 / d * sqrt(mn2 + if(mn2 < r * r * md2, 1, -1) * r * r * md2) AS hsg_rate_moe
FROM margins

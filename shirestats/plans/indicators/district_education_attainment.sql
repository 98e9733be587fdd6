WITH totals AS (
    SELECT state_abbr, district, date, count(*) AS n_counties,
           if(bool_or(total_hsg IS NULL), NULL, sum(total_hsg)) AS add_total_hsg,
           if(bool_or(total_18up_pop IS NULL), NULL, sum(total_18up_pop)) AS add_total_18up
    FROM @schooling_totals AS s JOIN @district_counties AS d USING (fips)
    WHERE year(date) >= 2016 GROUP BY ALL)
SELECT *, change(add_hsg, 1) AS add_hsg_chg
FROM (SELECT *, pct(add_total_hsg, add_total_18up) AS add_hsg FROM totals) AS rates
WINDOW w AS (PARTITION BY state_abbr, district ORDER BY date)
QUALIFY year(date) >= 2017

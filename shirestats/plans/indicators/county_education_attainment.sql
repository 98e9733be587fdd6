SELECT *, change(co_hsg, 1) AS co_hsg_chg
FROM (SELECT *, pct(total_hsg, total_18up_pop) AS co_hsg
      FROM @schooling_totals AS s SEMI JOIN counties USING (fips)
      WHERE year(date) >= 2016) AS rates
WINDOW w AS (PARTITION BY fips ORDER BY date)
QUALIFY year(date) >= 2017

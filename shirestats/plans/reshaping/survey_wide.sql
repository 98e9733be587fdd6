SELECT wide.*, total_hsg, total_18up_pop
FROM (SELECT geoid, date, variable_alias, estimate FROM @current_schooling AS s)
PIVOT (max(estimate) FOR variable_alias IN (
    'asso_25_up', 'ba_18_24', 'bach_25_up', 'grad_25_up', 'hsg_18_24', 'hsg_25_up', 'pop_18_24',
    'pop_25_up', 'sc_25_up', 'sca_18_24')) AS wide
JOIN @schooling_totals AS t ON t.fips = wide.geoid AND t.date = wide.date

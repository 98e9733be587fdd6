SELECT 'GDP' AS search_term, entry_code, dataset, entry_label FROM source_catalog
WHERE entry_label ILIKE '%gdp%'
UNION ALL
SELECT 'S1501', entry_code, dataset, entry_label FROM source_catalog WHERE entry_code LIKE '%S1501%'

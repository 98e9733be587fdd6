SELECT entry_code, entry_label, p[1] AS label1, p[2] AS label2, p[3] AS label3, p[4] AS label4,
       p[5] AS label5, p[6] AS label6, p[7] AS label7, p[8] AS label8, p[9] AS label9,
       len(p)::INTEGER AS n_levels
FROM (SELECT *, string_split(entry_label, '!!') AS p FROM source_catalog) AS labels
WHERE dataset = 'survey'

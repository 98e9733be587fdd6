WITH split AS (
    SELECT *, [nullif(nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), ''), ' ')
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM @response_lines AS l WHERE feed = 'employment'
), data_lines AS (
    SELECT d.*, h.cells AS header,
           [CASE WHEN regexp_full_match(c, '[+-]?\d+') THEN try_cast(c AS BIGINT) END
            FOR c IN d.cells] AS numbers
    FROM split AS d JOIN split AS h USING (response_id)
    WHERE h.line_no = 1 AND d.line_no > 1
)
SELECT * FROM data_lines WHERE list_contains(header, 'area_fips') AND len(cells) = len(header)

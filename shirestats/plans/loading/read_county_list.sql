WITH split AS (
    SELECT *, [regexp_replace(regexp_replace(f, '^ +| +$', '', 'g'), '^"(.*)"$', '\1')
               FOR f IN string_split(line, chr(9))] AS cells
    FROM @response_lines AS l WHERE feed = 'county_list')
SELECT response_id, cells[1] AS fips, cells[2] AS county_name, cells[3] AS state_abbr, fetched_at
FROM split
WHERE line_no > 1 AND len(cells) = 3 AND NOT list_contains(cells, '')
  AND response_id IN (SELECT response_id FROM split
                      WHERE line_no = 1 AND cells = ['FIPS', 'Name', 'State'])

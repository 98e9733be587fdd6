SELECT response_id, nullif(regexp_extract(request_path, '/state=([^/]*)', 1), '') AS state_abbr,
       tokens[1] AS county_name, tokens[2] AS abbreviation, fetched_at
FROM (SELECT *, [regexp_replace(t, '^"(.*)"$', '\1')
                 FOR t IN regexp_extract_all(line, '"[^"]*"|[^ \t]+')] AS tokens
      FROM @response_lines AS l WHERE feed = 'abbreviations') AS split
WHERE len(tokens) = 2 AND tokens <> ['Name', 'Abbreviations']

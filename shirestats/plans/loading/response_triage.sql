WITH opened AS (
    SELECT *, try_cast(payload AS JSON) AS body, split_part(payload, chr(10), 1) AS first_line
    FROM saved_responses
), judged AS (
    SELECT response_id, feed, request_path, CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
        WHEN feed NOT IN ('series', 'survey', 'regional', 'national', 'employment', 'county_list',
                          'abbreviations') THEN 'unknown_feed'
        WHEN feed IN ('series', 'survey', 'regional', 'national') AND body IS NULL THEN 'malformed'
        WHEN CASE feed
            WHEN 'series' THEN json_type(body, '$.observations') = 'ARRAY'
            WHEN 'survey' THEN list_distinct(json_type(body, '$[*]')) = ['ARRAY']
            WHEN 'employment' THEN contains(first_line, 'area_fips')
            WHEN 'county_list' THEN contains(first_line, 'FIPS')
            WHEN 'abbreviations' THEN contains(first_line, 'Abbreviations')
            ELSE json_type(body, '$.BEAAPI.Results.Data') = 'ARRAY' END THEN 'ok'
        ELSE 'no_data' END AS verdict
    FROM opened
)
SELECT *, bool_and(verdict <> 'ok') OVER (PARTITION BY request_path) AS needs_refetch FROM judged

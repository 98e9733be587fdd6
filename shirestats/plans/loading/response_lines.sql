SELECT response_id, feed, request_path, fetched_at,
       unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
FROM (SELECT *, regexp_split_to_array(payload, '\r?\n') AS lines FROM saved_responses
      WHERE http_status = 200 AND feed IN ('employment', 'county_list', 'abbreviations')) AS texts

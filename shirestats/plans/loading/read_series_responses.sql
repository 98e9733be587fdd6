SELECT response_id, nullif(regexp_extract(request_path, '/series_id=([^/]*)', 1), '') AS series_id,
       try_cast(element ->> 'date' AS DATE) AS obs_date,
       list_filter([try_cast(element ->> 'value' AS DOUBLE)],
                   lambda x: isfinite(x))[1] AS obs_value,
       fetched_at
FROM (SELECT *, unnest(json_extract(try_cast(payload AS JSON), '$.observations[*]')) AS element
      FROM saved_responses WHERE feed = 'series' AND http_status = 200) AS elements
WHERE regexp_full_match(element ->> 'date', '\d{4}-\d\d-\d\d') AND year(obs_date) >= 2000

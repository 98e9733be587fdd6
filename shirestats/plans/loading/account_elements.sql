SELECT response_id, feed, fetched_at, element,
       CASE WHEN regexp_full_match(element ->> 'UNIT_MULT', '[+-]?\d+')
            THEN try_cast(element ->> 'UNIT_MULT' AS INTEGER) END AS unit_mult,
       list_filter([try_cast(replace(element ->> 'DataValue', ',', '') AS DOUBLE)],
                   lambda x: isfinite(x))[1] AS data_value
FROM (SELECT *, unnest(json_extract(try_cast(payload AS JSON), '$.BEAAPI.Results.Data[*]'))
          AS element
      FROM saved_responses WHERE feed IN ('regional', 'national') AND http_status = 200) AS elements

WITH bodies AS (
    SELECT *, json_extract(try_cast(payload AS JSON), '$[*]') AS arrays
    FROM saved_responses WHERE feed = 'survey' AND http_status = 200
), places AS (
    SELECT response_id, request_path, fetched_at, arrays[1] ->> '$[*]' AS header,
           unnest(arrays[2:]) ->> '$[*]' AS cells
    FROM bodies
    WHERE list_bool_and([json_type(a) IS NOT DISTINCT FROM 'ARRAY' FOR a IN arrays])
), numbers AS (
    SELECT *, [CASE WHEN isfinite(try_cast(c AS DOUBLE)) AND try_cast(c AS DOUBLE) >= 0
                    THEN try_cast(c AS DOUBLE) END FOR c IN cells] AS persons
    FROM places
)
SELECT response_id, nullif(regexp_extract(request_path, '/year=([^/]*)', 1), '') AS data_year,
       coalesce(cells[list_position(header, 'state')] || cells[list_position(header, 'county')],
                cells[list_position(header, 'us')]) AS geoid,
       cells[list_position(header, 'NAME')] AS place_name, variable_code, variable_alias,
       persons[list_position(header, variable_code || 'E')] AS estimate,
       persons[list_position(header, variable_code || 'M')] AS moe, fetched_at
FROM numbers JOIN @schooling_variables AS v ON list_contains(header, variable_code || 'E')

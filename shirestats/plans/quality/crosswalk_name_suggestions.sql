WITH unmatched AS (
    SELECT entry_id, state_abbr, county_name AS entry_name
    FROM district_members ANTI JOIN counties USING (state_abbr, county_name)
), pairs AS (
    SELECT entry_id, fips, county_name,
           string_split(lower(trim(entry_name, ' ')), '') AS a,
           string_split(lower(trim(county_name, ' ')), '') AS b
    FROM unmatched JOIN counties USING (state_abbr)
), nearest AS (
    -- levenshtein counts bytes here, so each letter of a pair is first given a one-byte code.
    SELECT DISTINCT ON (entry_id) entry_id, fips AS suggested_fips, county_name AS suggested_name,
           levenshtein(
               array_to_string([chr(list_position(letters, c)) FOR c IN a IF c <> ''], ''),
               array_to_string([chr(list_position(letters, c)) FOR c IN b IF c <> ''], '')
           )::INTEGER AS distance
    FROM (SELECT *, list_sort(list_distinct(a || b)) AS letters FROM pairs) AS coded
    WHERE distance <= 2 ORDER BY distance, fips
)
SELECT * FROM unmatched LEFT JOIN nearest USING (entry_id)

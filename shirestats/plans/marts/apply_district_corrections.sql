WITH former_members AS @district_counties,
old_cells AS @district_cells,
corrected AS (
    SELECT entry_id, m.state_abbr, coalesce(suggested_name, county_name) AS county_name, district
    FROM district_members AS m
    LEFT JOIN (FROM @crosswalk_name_suggestions AS s
               WHERE suggested_fips NOT IN (SELECT fips FROM former_members)) AS c USING (entry_id)
), new_cells AS (
    WITH district_members AS (FROM corrected) FROM @district_cells AS d
), gains AS (
    WITH district_members AS (FROM corrected)
    SELECT state_abbr, district, count(*) AS n_joined
    FROM @district_counties AS d ANTI JOIN former_members USING (fips, district) GROUP BY ALL
)
SELECT state_abbr, district, date, column_name, o.amount AS old_value, n.amount AS new_value,
       coalesce(n_joined, 0) AS n_joined
FROM old_cells AS o FULL JOIN new_cells AS n USING (state_abbr, district, date, column_name)
LEFT JOIN gains USING (state_abbr, district)
WHERE (o.amount IS NULL) <> (n.amount IS NULL)
   OR abs(o.amount - n.amount) > 1e-9 * greatest(abs(o.amount), abs(n.amount))

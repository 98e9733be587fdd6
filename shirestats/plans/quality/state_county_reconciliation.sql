WITH figures AS @current_employment,
published AS (
    SELECT state_abbr, own_code, industry_code, data_year, annual_avg_emplvl AS state_level
    FROM figures JOIN states ON area_fips = state_fips
), summed AS (
    SELECT state_abbr, own_code, industry_code, data_year,
           sum(annual_avg_emplvl)::BIGINT AS county_sum, count(annual_avg_emplvl) AS known,
           count(*) AS present
    FROM figures JOIN counties ON area_fips = fips JOIN states USING (state_abbr) GROUP BY ALL
)
SELECT state_abbr, own_code, industry_code, data_year, state_level, county_sum,
       coalesce(known, 0) AS n_reported, coalesce(present - known, 0) AS n_null,
       state_level - county_sum AS residual
FROM published FULL JOIN summed USING (state_abbr, own_code, industry_code, data_year)

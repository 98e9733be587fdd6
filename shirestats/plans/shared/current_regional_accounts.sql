SELECT * FROM regional_accounts
QUALIFY row_number() OVER (
    PARTITION BY geo_fips, line_code, time_period ORDER BY fetched_at DESC) = 1

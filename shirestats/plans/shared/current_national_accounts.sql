SELECT * FROM national_accounts
QUALIFY row_number() OVER (
    PARTITION BY table_code, line_number, time_period ORDER BY fetched_at DESC) = 1

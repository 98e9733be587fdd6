SELECT 'S1501_C01_' || number AS variable_code, variable_alias
FROM (VALUES
    ('001', 'pop_18_24'), ('003', 'hsg_18_24'), ('004', 'sca_18_24'), ('005', 'ba_18_24'),
    ('006', 'pop_25_up'), ('009', 'hsg_25_up'), ('010', 'sc_25_up'), ('011', 'asso_25_up'),
    ('012', 'bach_25_up'), ('013', 'grad_25_up')
) AS variables (number, variable_alias)

SELECT fips, state_abbr,
       unnest(['household_income', 'num_unemployed', 'clf', 'ppl_pov', 'population']) AS measure,
       unnest(['MHI' || state_abbr || fips || 'A052NCEN',
               'LAUCN' || fips || '0000000004A',
               'LAUCN' || fips || '0000000006A',
               'PEAA' || state_abbr || fips || 'A647NCEN',
               state_abbr || abbreviation || 'POP']) AS series_id
FROM counties
LEFT JOIN (SELECT DISTINCT * FROM county_abbreviations) AS a USING (state_abbr, county_name)

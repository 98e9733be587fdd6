SELECT rates.*, updated_at
FROM @county_unemployment_rate AS rates JOIN @county_labour AS labour USING (fips, date)

WITH counties AS @downloaded_counties,
     county_abbreviations AS @downloaded_abbreviations,
     series_observations AS @downloaded_series,
     survey_estimates AS @downloaded_schooling,
     area_employment AS @downloaded_employment,
     regional_accounts AS @downloaded_regional_accounts
SELECT * FROM @county_mart AS mart

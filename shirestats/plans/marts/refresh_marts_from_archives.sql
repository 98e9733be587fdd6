WITH series_observations AS @downloaded_series,
     survey_estimates AS @downloaded_schooling,
     area_employment AS (SELECT * FROM @employment_archive_requests AS e WHERE qtr = 'a'),
     regional_accounts AS @downloaded_regional_accounts,
     national_accounts AS @downloaded_national_accounts
SELECT * FROM @published_indicators AS i

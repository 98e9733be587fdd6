WITH series_observations AS @downloaded_series,
     survey_estimates AS @downloaded_schooling,
     area_employment AS @downloaded_employment,
     national_accounts AS @downloaded_national_accounts
SELECT * FROM @national_mart AS mart

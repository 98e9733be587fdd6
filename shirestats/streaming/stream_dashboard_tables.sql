WITH series_observations AS @merged_series,
     survey_estimates AS @merged_schooling,
     area_employment AS @merged_employment,
     regional_accounts AS @merged_regional_accounts,
     national_accounts AS @merged_national_accounts
SELECT * FROM @published_indicators AS i

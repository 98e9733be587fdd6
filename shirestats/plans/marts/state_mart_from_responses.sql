WITH series_observations AS @downloaded_series,
     area_employment AS @downloaded_employment,
     regional_accounts AS @downloaded_regional_accounts
SELECT * FROM @state_mart AS mart

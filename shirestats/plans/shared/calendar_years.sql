SELECT y::INTEGER AS yr, y::VARCHAR AS year_text, make_date(y, 1, 1) AS date
FROM range(2000, 2100) AS years (y)

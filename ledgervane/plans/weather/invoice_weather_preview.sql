SELECT * FROM {{invoice_weather}} ORDER BY ALL LIMIT 10

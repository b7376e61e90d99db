SELECT * EXCLUDE (received_at), date_trunc('month', wx_date)::DATE AS wx_month
FROM {{invoice_readings}}
WHERE received_at < '2024-07-01' OR wx_month = '2024-06-01'

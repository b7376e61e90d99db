SELECT * EXCLUDE (received_at) FROM {{invoice_readings}}

SELECT * FROM {{latest_invoice_versions}} WHERE transaction_type_id = 1

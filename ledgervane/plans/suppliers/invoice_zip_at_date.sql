WITH periods AS {{supplier_zip_history}}
SELECT supplier_transaction_id, invoice.supplier_id, transaction_date, past.zip AS zip_at_date,
       latest.zip AS latest_zip, coalesce(past.zip <> latest.zip, false) AS moved_since
FROM {{current_invoices}} AS invoice
LEFT JOIN periods AS past
    ON past.supplier_id = invoice.supplier_id AND past.valid_from <= transaction_date
   AND coalesce(past.valid_to, DATE 'infinity') > transaction_date
LEFT JOIN periods AS latest ON latest.supplier_id = invoice.supplier_id AND latest.valid_to IS NULL

SELECT supplier_transaction_id, supplier_id, transaction_amount, transaction_date FROM invoice_ledger
ORDER BY ALL LIMIT 10

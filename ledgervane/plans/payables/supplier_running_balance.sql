SELECT supplier_transaction_id, supplier_id, transaction_date, row_number() OVER account AS entry_no,
       transaction_amount, sum(coalesce(transaction_amount, 0)) OVER account AS running_balance
FROM {{latest_invoice_versions}}
WHERE supplier_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW account AS (PARTITION BY supplier_id ORDER BY transaction_date, supplier_transaction_id)

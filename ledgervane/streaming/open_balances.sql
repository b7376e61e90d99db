SELECT supplier_id, count(*) AS open_items, sum(outstanding_balance) AS open_amount,
       min(transaction_date) AS oldest_open_date
FROM {{latest_invoice_versions}}
WHERE supplier_id IS NOT NULL AND outstanding_balance <> 0
GROUP BY ALL

SELECT * EXCLUDE (supplier_id, transaction_date), transaction_date
FROM {{reconcile_invoices}}
ORDER BY abs(purchase_order_id::HUGEINT) DESC, 1, 2, 3, 4, 5, 6
LIMIT 10

SELECT date_trunc('month', order_date)::DATE AS order_month,
       row_number() OVER (PARTITION BY order_month ORDER BY variance, purchase_order_id, supplier_id)::INT AS place,
       purchase_order_id, supplier_id, received_amount, billed_amount, variance
FROM {{order_reconciliation}}
WHERE status = 'over_billed' AND order_date IS NOT NULL
QUALIFY place <= 10

WITH month_ends AS (
    SELECT last_day(make_date(2024, unnest(range(1, 13)), 1)) AS month_end
), receipts AS (
    SELECT month_end, purchase_order_id, supplier_id, sum(received) AS received
    FROM {{distinct_lines}} JOIN month_ends ON last_receipt_date <= month_end
    GROUP BY ALL
), bills AS (
    SELECT month_end, purchase_order_id, supplier_id, round(sum(amount_excluding_tax), 2) AS billed
    FROM {{latest_invoice_versions}} JOIN month_ends ON transaction_date <= month_end
    WHERE transaction_type_id IN (1, 2)
    GROUP BY ALL
), balances AS (
    SELECT month_end, supplier_id, coalesce(received, 0) - coalesce(billed, 0) AS excess
    FROM receipts FULL JOIN bills USING (month_end, purchase_order_id, supplier_id)
    WHERE purchase_order_id IS NOT NULL AND supplier_id IS NOT NULL
)
SELECT month_end, supplier_id, count(*) AS open_orders, sum(excess)::DECIMAL(38, 2) AS accrued_amount
FROM balances
WHERE excess > 0
GROUP BY ALL

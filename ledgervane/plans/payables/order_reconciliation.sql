WITH receipts AS (
    SELECT purchase_order_id, supplier_id, min(order_date) AS order_date, max(last_receipt_date) AS receipt_date,
           sum(received) AS received
    FROM {{distinct_lines}}
    GROUP BY ALL
), bills AS (
    SELECT purchase_order_id, supplier_id, round(sum(coalesce(amount_excluding_tax, 0)), 2) AS billed, count(*) AS bills
    FROM {{latest_invoice_versions}}
    WHERE transaction_type_id IN (1, 2)
    GROUP BY ALL
)
SELECT purchase_order_id, supplier_id, order_date, receipt_date,
       coalesce(received, 0)::DECIMAL(38, 2) AS received_amount,
       coalesce(billed, 0)::DECIMAL(38, 2) AS billed_amount,
       coalesce(bills.bills, 0) AS bill_count,
       received_amount - billed_amount AS variance,
       CASE WHEN billed IS NULL THEN 'not_invoiced' WHEN received IS NULL THEN 'no_order'
            WHEN received < billed THEN 'over_billed' WHEN received = billed THEN 'matched'
            ELSE 'under_billed' END AS status
FROM receipts FULL JOIN bills USING (purchase_order_id, supplier_id)
WHERE purchase_order_id IS NOT NULL AND supplier_id IS NOT NULL

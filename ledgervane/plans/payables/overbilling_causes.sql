WITH ordered AS (
    SELECT purchase_order_id, supplier_id, sum(ordered)::DECIMAL(38, 2) AS ordered_amount,
           count(*) > count(*) FILTER (expected_unit_price_per_outer > 0) AS has_unpriced_line
    FROM {{distinct_lines}}
    GROUP BY ALL
), repeated AS (
    SELECT purchase_order_id, supplier_id, round(sum(amount_excluding_tax), 2) AS repeated_amount
    FROM {{current_invoices}} SEMI JOIN {{duplicate_invoices}} USING (supplier_transaction_id)
    GROUP BY ALL
)
SELECT purchase_order_id, supplier_id, ordered_amount, received_amount, billed_amount,
       CASE WHEN variance + repeated_amount >= 0 THEN 'double_entry'
            WHEN billed_amount <= ordered_amount THEN 'billed_as_ordered'
            WHEN has_unpriced_line THEN 'unpriced_lines'
            ELSE 'unexplained' END AS cause
FROM {{order_reconciliation}}
JOIN ordered USING (purchase_order_id, supplier_id)
LEFT JOIN repeated USING (purchase_order_id, supplier_id)
WHERE status = 'over_billed'

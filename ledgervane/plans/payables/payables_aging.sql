WITH open_items AS (
    SELECT supplier_id, outstanding_balance,
           DATE '2025-02-01' - transaction_date
               - coalesce((SELECT min(paymentdays) FROM supplier_master WHERE supplierid = supplier_id), 0) AS overdue
    FROM {{latest_invoice_versions}}
    WHERE supplier_id IS NOT NULL AND outstanding_balance <> 0
)
SELECT supplier_id,
       CASE WHEN overdue > 90 THEN 'over_90' WHEN overdue > 60 THEN '61_90' WHEN overdue > 30 THEN '31_60'
            WHEN overdue > 0 THEN '1_30' WHEN overdue <= 0 THEN 'not_due' ELSE 'undated' END AS age_bucket,
       count(*) AS open_items, sum(outstanding_balance) AS open_amount
FROM open_items
GROUP BY ALL

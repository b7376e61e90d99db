WITH suppliers AS (
    SELECT supplier_id, count(*) AS order_count, count(*) FILTER (status = 'over_billed') AS over_billed_orders,
           sum(received_amount) AS received_total, sum(variance) AS net_variance,
           coalesce(sum(abs(variance)) FILTER (status = 'over_billed'), 0) AS over_billed_amount,
           list(variance ORDER BY variance)[(count(*) + 1) // 2] AS median_variance
    FROM {{order_reconciliation}}
    WHERE status IN ('matched', 'over_billed', 'under_billed')
    GROUP BY supplier_id
)
SELECT *, rank() OVER (ORDER BY over_billed_amount DESC) AS over_billing_rank FROM suppliers

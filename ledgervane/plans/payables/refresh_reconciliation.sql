SELECT * EXCLUDE (exact_amount, total, total_before_last_quarter),
       total::DECIMAL(18, 2) AS po_total_amount,
       round(exact_amount, 2)::DECIMAL(18, 2) AS amount_excluding_tax,
       round(total - coalesce(exact_amount, 0), 2)::DECIMAL(18, 2) AS invoiced_vs_quoted,
       CASE WHEN total_before_last_quarter IS NULL THEN 'new'
            WHEN total_before_last_quarter <> total THEN 'changed'
            ELSE 'same' END AS change_kind
FROM {{invoice_totals}}

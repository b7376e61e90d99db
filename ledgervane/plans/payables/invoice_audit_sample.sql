WITH laid_out AS (
    SELECT supplier_transaction_id, supplier_id, amount_excluding_tax,
           sum(amount_excluding_tax) OVER (ORDER BY supplier_transaction_id) AS cumulative_amount
    FROM {{current_invoices}}
    WHERE amount_excluding_tax > 0
), points AS (
    SELECT unnest(generate_series(50000, floor(max(cumulative_amount))::BIGINT, 100000)) AS point FROM laid_out
)
SELECT laid_out.*, count(*) AS hits
FROM laid_out JOIN points ON point > cumulative_amount - amount_excluding_tax AND point <= cumulative_amount
GROUP BY ALL

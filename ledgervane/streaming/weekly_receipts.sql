SELECT supplier_id, date_trunc('week', last_receipt_date)::DATE AS week_start, count(*) AS line_count,
       sum(received)::DECIMAL(38, 2) AS received_amount
FROM {{distinct_lines}}
WHERE supplier_id IS NOT NULL AND last_receipt_date IS NOT NULL
GROUP BY ALL

WITH lines AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {{distinct_lines}}
)
SELECT ['supplier_month', 'supplier', 'month', 'all'][grouping(supplier_id, order_month) + 1] AS total_level,
       supplier_id, order_month, count(*) AS line_count, count(DISTINCT purchase_order_id) AS order_count,
       sum(ordered)::DECIMAL(38, 2) AS ordered_amount, sum(received)::DECIMAL(38, 2) AS received_amount,
       count(*) FILTER (received_outers < ordered_outers) AS short_lines
FROM lines
GROUP BY CUBE (supplier_id, order_month)
HAVING count(*) > 0

WITH periods AS (
    SELECT unnest([strftime(order_date, '%Y-%m'), 'all']) AS order_period, * FROM po_lines WHERE order_date IS NOT NULL
)
SELECT order_period, count(*) AS line_count, count(DISTINCT purchase_order_id) AS order_count,
       count(DISTINCT supplier_id) AS supplier_count, count(DISTINCT stock_item_id) AS item_count
FROM periods
GROUP BY order_period

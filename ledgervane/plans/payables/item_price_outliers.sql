WITH lines AS (
    SELECT *, expected_unit_price_per_outer::DECIMAL(38, 4) AS price FROM {{distinct_lines}} WHERE price IS NOT NULL
), usual AS (
    SELECT supplier_id, stock_item_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS middle
    FROM lines
    GROUP BY supplier_id, stock_item_id
    HAVING count(*) >= 5
)
SELECT purchase_order_line_id, purchase_order_id, supplier_id, stock_item_id, expected_unit_price_per_outer,
       middle::DECIMAL(18, 4) AS median_price
FROM lines JOIN usual USING (supplier_id, stock_item_id)
WHERE middle > 0 AND (price > 2 * middle OR 2 * price < middle)

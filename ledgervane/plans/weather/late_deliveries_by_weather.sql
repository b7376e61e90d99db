WITH deliveries AS (
    SELECT transit.*, min(receipt_date - expected_delivery_date) AS days_late
    FROM {{order_transit_weather}} AS transit JOIN po_lines USING (purchase_order_id, supplier_id)
    WHERE expected_delivery_date IS NOT NULL
    GROUP BY ALL
)
SELECT CASE WHEN freezing_days > 0 THEN 'freezing' WHEN max_high >= 30 THEN 'hot'
            WHEN max_high < 30 THEN 'mild' ELSE 'unknown' END AS weather,
       count(*) AS order_count, count(*) FILTER (days_late > 0) AS late_orders,
       avg(days_late) FILTER (days_late > 0) AS mean_days_late
FROM deliveries
GROUP BY ALL

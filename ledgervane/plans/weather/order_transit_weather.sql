WITH spans AS (
    SELECT purchase_order_id, supplier_id, min(order_date) AS order_date, max(last_receipt_date) AS receipt_date
    FROM po_lines
    WHERE purchase_order_id IS NOT NULL AND supplier_id IS NOT NULL
    GROUP BY ALL
)
SELECT spans.*, home.station_id, count(high_temp)::INT AS observed_days, max(high_temp) AS max_high,
       count(*) FILTER (high_temp <= 0)::INT AS freezing_days
FROM spans
LEFT JOIN {{home_stations}} AS home USING (supplier_id)
LEFT JOIN {{station_daily_highs}} AS high
    ON high.station_id = home.station_id AND observation_date BETWEEN order_date AND receipt_date
WHERE receipt_date >= order_date
GROUP BY ALL

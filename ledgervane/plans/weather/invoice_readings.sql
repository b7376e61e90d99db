-- The final table, with the time at which each reading arrived.
SELECT purchase_order_id, supplier_id, zip AS zip_code, observation_date AS wx_date,
       invoice.* EXCLUDE (supplier_transaction_id, supplier_id, purchase_order_id, transaction_date),
       tmax AS high_temp, received_at
FROM {{reconcile_invoices}} AS invoice
JOIN {{supplier_stations}} USING (supplier_id)
JOIN weather_daily USING (station_id)
WHERE observation_date = transaction_date AND tmax IS NOT NULL

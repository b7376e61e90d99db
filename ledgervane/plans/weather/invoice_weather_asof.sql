SELECT supplier_transaction_id, supplier_id, transaction_date, zip, home.station_id,
       observation_date AS wx_date, high_temp
FROM {{current_invoices}}
LEFT JOIN {{home_stations}} AS home USING (supplier_id)
LEFT JOIN {{station_daily_highs}} AS high
    ON high.station_id = home.station_id AND observation_date BETWEEN transaction_date - 7 AND transaction_date
QUALIFY 1 = row_number() OVER (PARTITION BY supplier_transaction_id ORDER BY observation_date DESC)

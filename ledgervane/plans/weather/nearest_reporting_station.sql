WITH asked AS (
    SELECT DISTINCT zip, transaction_date AS wx_date
    FROM invoice_ledger JOIN {{supplier_stations}} USING (supplier_id)
    WHERE transaction_date IS NOT NULL
), answered AS (
    SELECT zip, wx_date, station_id, distance_km, high_temp
    FROM asked JOIN {{station_distances}} USING (zip) JOIN {{station_daily_highs}} USING (station_id)
    WHERE observation_date = wx_date
    QUALIFY place = min(place) OVER (PARTITION BY zip, wx_date)
)
SELECT * FROM asked LEFT JOIN answered USING (zip, wx_date)

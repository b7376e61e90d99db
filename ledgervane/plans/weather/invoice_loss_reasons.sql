WITH places AS {{supplier_stations}}, transactions AS (
    SELECT supplier_transaction_id, supplier_id, purchase_order_id, transaction_date, count(*) AS ledger_rows
    FROM invoice_ledger
    GROUP BY ALL
)
SELECT *,
       CASE WHEN supplier_id IS NULL OR purchase_order_id IS NULL THEN 'missing_key'
            WHEN NOT EXISTS (
                FROM po_lines WHERE supplier_id = own.supplier_id AND purchase_order_id = own.purchase_order_id
            ) THEN 'no_order_lines'
            WHEN NOT EXISTS (FROM {{supplier_zip5}} WHERE supplier_id = own.supplier_id) THEN 'no_postal_code'
            WHEN NOT EXISTS (FROM places WHERE supplier_id = own.supplier_id) THEN 'no_station'
            WHEN NOT EXISTS (
                FROM places JOIN weather_daily USING (station_id)
                WHERE supplier_id = own.supplier_id AND observation_date = own.transaction_date AND tmax IS NOT NULL
            ) THEN 'no_reading'
            ELSE 'kept' END AS outcome
FROM transactions AS own

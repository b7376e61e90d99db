SELECT DISTINCT ON (supplier_id) * FROM {{supplier_stations}} ORDER BY supplier_id, zip

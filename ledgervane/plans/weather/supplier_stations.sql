SELECT supplier_id, zip, station_id FROM {{supplier_zip5}} JOIN {{nearest_station}} ON zip = zip5

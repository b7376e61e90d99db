SELECT station_id, try_cast(latitude AS DOUBLE) AS lat, try_cast(longitude AS DOUBLE) AS lon
FROM weather_stations
WHERE regexp_full_match(latitude || longitude, '[-+.0-9eE ]+') AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180

-- Every pair of a supplier ZIP and a station.
WITH pairs AS (
    SELECT zip, station_id,
           sin(radians(lat - zip_lat) / 2) ^ 2
               + cos(radians(zip_lat)) * cos(radians(lat)) * sin(radians(lon - zip_lon) / 2) ^ 2 AS haversine
    FROM {{zip_positions}} SEMI JOIN {{supplier_zips}} USING (zip), {{station_positions}}
)
SELECT zip, station_id, asin(sqrt(least(min(haversine), 1))) * 2 * 6371 AS distance_km,
       row_number() OVER (PARTITION BY zip ORDER BY round(distance_km, 9), station_id) AS place
FROM pairs
GROUP BY zip, station_id

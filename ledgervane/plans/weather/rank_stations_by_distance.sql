WITH pairs AS (
    SELECT zip, station_id,
           sin(radians(lat - zip_lat) / 2) ^ 2
               + cos(radians(zip_lat)) * cos(radians(lat)) * sin(radians(lon - zip_lon) / 2) ^ 2 AS haversine
    FROM {{zip_positions}}, {{station_positions}}
), distances AS (
    SELECT zip, station_id, asin(sqrt(least(min(haversine), 1))) * 2 * 6371 AS distance_km FROM pairs GROUP BY ALL
)
SELECT zip, row_number() OVER (PARTITION BY zip ORDER BY round(distance_km, 9), station_id)::INT AS place,
       station_id, distance_km
FROM distances
QUALIFY place <= 5

WITH earlier AS (
    SELECT zip, arg_min(station_id, place) AS previous_station_id
    FROM {{station_distances}} JOIN weather_stations USING (station_id)
    WHERE opened_on IS NULL OR opened_on < '2024-01-01'
    GROUP BY zip
)
SELECT *, station_id IS DISTINCT FROM previous_station_id AS reassigned
FROM {{nearest_station}} LEFT JOIN earlier USING (zip)

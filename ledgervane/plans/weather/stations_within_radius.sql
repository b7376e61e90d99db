WITH zips AS (
    SELECT DISTINCT zip FROM {{zip_positions}} SEMI JOIN {{supplier_zips}} USING (zip)
), in_range AS (
    SELECT zip, station_id FROM {{station_distances}} WHERE distance_km <= 50
)
SELECT zip, count(DISTINCT in_range.station_id) AS station_count, count(DISTINCT high.station_id) AS reporting_count,
       count(DISTINCT observation_date) AS covered_days
FROM zips
LEFT JOIN in_range USING (zip)
LEFT JOIN {{station_daily_highs}} AS high ON high.station_id = in_range.station_id
GROUP BY zip

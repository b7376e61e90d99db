SELECT zip, observation_date AS wx_date, count(*)::INT AS station_count,
       weighted_avg(high.high_temp::DOUBLE, 1 / greatest(distance_km, 1) ^ 2) AS high_temp
FROM {{station_distances}} JOIN {{station_daily_highs}} AS high USING (station_id)
WHERE place <= 5
GROUP BY zip, observation_date

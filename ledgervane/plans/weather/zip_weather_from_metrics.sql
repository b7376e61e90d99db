SELECT zip, observation_date AS wx_date, metric_value AS high_temp
FROM weather_metrics JOIN {{nearest_station}} USING (station_id)
WHERE upper(metric) = 'TMAX' AND metric_value IS NOT NULL

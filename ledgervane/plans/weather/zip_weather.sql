SELECT zip, observation_date AS wx_date, tmax AS high_temp
FROM weather_daily JOIN {{nearest_station}} USING (station_id)
WHERE tmax IS NOT NULL

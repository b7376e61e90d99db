SELECT station_id, observation_date, round(tmax::TEXT::DECIMAL(38, 30), 1)::DECIMAL(4, 1) AS high_temp, received_at
FROM weather_daily
WHERE tmax BETWEEN -90 AND 60
QUALIFY 1 = row_number() OVER (PARTITION BY station_id, observation_date ORDER BY received_at DESC, tmax DESC)

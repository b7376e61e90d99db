WITH readings AS (
    SELECT station_id, observation_date, received_at, lower(metric) AS measure, metric_value AS reading
    FROM weather_metrics
    UNION ALL SELECT station_id, observation_date, received_at, 'tmax', tmax FROM weather_daily
    UNION ALL SELECT station_id, observation_date, received_at, 'tmin', tmin FROM weather_daily
    UNION ALL SELECT station_id, observation_date, received_at, 'prcp', prcp FROM weather_daily
), latest AS (
    SELECT * FROM readings
    WHERE measure IN ('tmax', 'tmin', 'prcp') AND NOT isnan(reading)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id, observation_date, measure ORDER BY received_at DESC, reading DESC
    )
)
SELECT station_id, observation_date, max(reading) FILTER (measure = 'tmax') AS tmax,
       max(reading) FILTER (measure = 'tmin') AS tmin, max(reading) FILTER (measure = 'prcp') AS prcp
FROM latest
GROUP BY ALL

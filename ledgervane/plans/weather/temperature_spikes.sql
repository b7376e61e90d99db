WITH highs AS {{station_daily_highs}}
SELECT station_id, today.observation_date, today.high_temp, count(*)::INT AS baseline_days,
       avg(earlier.high_temp)::DOUBLE AS baseline_mean
FROM highs AS today JOIN highs AS earlier USING (station_id)
WHERE today.observation_date - earlier.observation_date BETWEEN 1 AND 30
GROUP BY station_id, today.observation_date, today.high_temp
HAVING count(*) >= 15 AND abs(sum(today.high_temp - earlier.high_temp)) > 15 * count(*)

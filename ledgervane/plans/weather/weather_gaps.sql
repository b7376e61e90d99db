WITH steps AS (
    SELECT station_id, observation_date,
           lag(observation_date) OVER (PARTITION BY station_id ORDER BY observation_date) AS previous_date
    FROM {{station_daily_highs}}
)
SELECT station_id, previous_date + 1 AS gap_start, observation_date - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS missing_days
FROM steps
WHERE gap_start <= gap_end

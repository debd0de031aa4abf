-- Exact duration quantiles at rank max(1, ceil(p*n)) and the mean, over the 7 days from 2024-05-20 on.
WITH t AS (
  SELECT distance_category, time_of_day, date_diff('second', pickup_datetime, dropoff_datetime) AS secs
  FROM valid_trips
  WHERE pickup_date >= DATE '2024-05-20' - INTERVAL 7 DAY AND trip_duration_minutes BETWEEN 1 AND 240
), r AS (
  SELECT *, row_number() OVER (PARTITION BY distance_category, time_of_day ORDER BY secs) AS rn,
    count(*) OVER (PARTITION BY distance_category, time_of_day) AS n
  FROM t
)
SELECT distance_category, time_of_day, CAST(count(*) AS BIGINT) AS trip_count,
  round(min(secs) FILTER (WHERE rn = greatest(1, (25 * n + 99) // 100)) / 60.0, 1) AS p25_minutes,
  round(min(secs) FILTER (WHERE rn = greatest(1, (50 * n + 99) // 100)) / 60.0, 1) AS median_minutes,
  round(min(secs) FILTER (WHERE rn = greatest(1, (75 * n + 99) // 100)) / 60.0, 1) AS p75_minutes,
  round(min(secs) FILTER (WHERE rn = greatest(1, (95 * n + 99) // 100)) / 60.0, 1) AS p95_minutes,
  CAST((20 * sum(secs) + 60 * count(*)) // (120 * count(*)) AS DOUBLE) / 10 AS avg_minutes
FROM r GROUP BY distance_category, time_of_day
ORDER BY distance_category, time_of_day

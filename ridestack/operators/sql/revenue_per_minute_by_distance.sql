-- Revenue per trip minute in each distance band.
SELECT distance_category, count(*) AS trip_count,
  CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
  CAST(sum(date_diff('second', pickup_datetime, dropoff_datetime)) AS DOUBLE) / 60.0 AS total_minutes,
  CAST(sum(CAST(total_amount AS DECIMAL(38,10))) AS DOUBLE)
    / (CAST(sum(date_diff('second', pickup_datetime, dropoff_datetime)) AS DOUBLE) / 60.0) AS revenue_per_minute
FROM valid_trips WHERE total_amount IS NOT NULL GROUP BY distance_category

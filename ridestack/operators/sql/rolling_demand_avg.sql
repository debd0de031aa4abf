-- Unrounded mean over the current and six preceding rows of each series.
SELECT pickup_date, pickup_hour, pickup_borough, daily_trips,
  avg(CAST(daily_trips AS DOUBLE)) OVER (PARTITION BY pickup_hour, pickup_borough ORDER BY pickup_date
    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg
FROM daily_trips

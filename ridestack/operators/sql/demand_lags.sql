-- Daily trips with the counts one and seven rows earlier in the same hour-borough series.
SELECT pickup_date, pickup_hour, pickup_borough, daily_trips,
  lag(daily_trips, 1) OVER w AS trips_lag_1d,
  lag(daily_trips, 7) OVER w AS trips_lag_7d
FROM daily_trips
WINDOW w AS (PARTITION BY pickup_hour, pickup_borough ORDER BY pickup_date)

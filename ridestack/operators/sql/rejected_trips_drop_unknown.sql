-- Enriched trips with a definite rule failure under three-valued logic.
SELECT * FROM enriched_trips
WHERE NOT (
  fare_amount > 0 AND NOT isnan(fare_amount) AND NOT isinf(fare_amount)
  AND trip_distance > 0 AND NOT isnan(trip_distance) AND NOT isinf(trip_distance)
  AND trip_duration_minutes > 0
  AND passenger_count IS NOT NULL AND passenger_count > 0
  AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.6
  AND dropoff_latitude BETWEEN 40.4 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.6)

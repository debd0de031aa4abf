-- Enriched trips with their validity flag: every rule must hold and a NULL fails.
SELECT *,
  COALESCE(
    isfinite(fare_amount) AND fare_amount > 0
    AND isfinite(trip_distance) AND trip_distance > 0
    AND trip_duration_minutes > 0
    AND passenger_count IS NOT NULL AND passenger_count > 0
    AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.6
    AND dropoff_latitude BETWEEN 40.4 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.6,
    FALSE) AS is_valid
FROM enriched_trips

-- Rows failing each validity rule per pickup date, all seven rules for every date.
SELECT pickup_date, rule, CAST(failed_rows AS BIGINT) AS failed_rows
FROM (
  SELECT pickup_date,
    count(*) FILTER (WHERE NOT COALESCE(isfinite(fare_amount) AND fare_amount > 0, FALSE)) AS fare_not_positive,
    count(*) FILTER (WHERE NOT COALESCE(isfinite(trip_distance) AND trip_distance > 0, FALSE)) AS distance_not_positive,
    count(*) FILTER (WHERE NOT COALESCE(trip_duration_minutes > 0, FALSE)) AS duration_not_positive,
    count(*) FILTER (WHERE NOT COALESCE(passenger_count > 0, FALSE)) AS passengers_missing,
    count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_unparsed,
    count(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_unparsed,
    count(*) FILTER (WHERE NOT COALESCE(
      pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.6
      AND dropoff_latitude BETWEEN 40.4 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.6, FALSE)) AS out_of_bounds
  FROM enriched_trips GROUP BY pickup_date
) UNPIVOT (failed_rows FOR rule IN (fare_not_positive, distance_not_positive, duration_not_positive,
  passengers_missing, pickup_unparsed, dropoff_unparsed, out_of_bounds))

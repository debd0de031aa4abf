-- Trips whose pickup and dropoff both lie in the city box, edges included.
SELECT trip_id, source_file, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM trip_records
WHERE pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.6
  AND dropoff_latitude BETWEEN 40.4 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.6

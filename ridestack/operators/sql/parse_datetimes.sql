-- Pickup and dropoff text parsed strictly as yyyy-MM-dd HH:mm:ss.
SELECT trip_id, source_file, pickup_datetime, dropoff_datetime FROM enriched_trips

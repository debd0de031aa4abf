-- Fare over distance for a positive distance.
SELECT trip_id, source_file, fare_amount, trip_distance, fare_per_mile FROM enriched_trips

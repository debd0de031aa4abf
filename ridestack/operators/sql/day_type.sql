-- Pickup day of week and weekday/weekend label.
SELECT trip_id, source_file, pickup_dow, day_type FROM enriched_trips

-- Pickup hour and its band.
SELECT trip_id, source_file, pickup_hour, time_of_day FROM enriched_trips

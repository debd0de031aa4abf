-- Trip duration in minutes from whole seconds.
SELECT trip_id, source_file, trip_duration_minutes FROM enriched_trips

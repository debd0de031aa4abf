-- Distance band of every trip.
SELECT trip_id, source_file, trip_distance, distance_category FROM enriched_trips

-- Calendar year, month, day and date of the pickup.
SELECT trip_id, source_file, pickup_year, pickup_month, pickup_day, pickup_date FROM enriched_trips

-- Bronze row count, NULL trip ids and their rate rounded half to even to 4 places.
SELECT total_records, null_trip_ids,
  CASE WHEN total_records = 0 THEN 0.0
       ELSE CAST(round_even(CAST(null_trip_ids AS DECIMAL(38, 20)) / total_records, 4) AS DOUBLE) END AS null_rate
FROM (SELECT count(*) AS total_records, count(*) FILTER (WHERE trip_id IS NULL) AS null_trip_ids FROM trip_records)

-- Rows, rejects, NULL trip ids and rejection rate per landing file.
SELECT source_file, count(*) AS "rows", count(*) FILTER (WHERE NOT is_valid) AS rejected_rows,
  count(*) FILTER (WHERE trip_id IS NULL) AS null_trip_ids,
  CAST(count(*) FILTER (WHERE NOT is_valid) AS DOUBLE) / count(*) AS rejection_rate
FROM checked_trips GROUP BY source_file

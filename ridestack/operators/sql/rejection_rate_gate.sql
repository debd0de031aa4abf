-- Share of enriched trips rejected, and whether it is within ten percent.
SELECT total_rows, rejected_rows,
  COALESCE(CAST(rejected_rows AS DOUBLE) / NULLIF(total_rows, 0), 0.0) AS rejection_rate,
  COALESCE(CAST(rejected_rows AS DOUBLE) / NULLIF(total_rows, 0), 0.0) <= 0.10 AS passed
FROM (SELECT count(*) AS total_rows, count(*) FILTER (WHERE NOT is_valid) AS rejected_rows FROM checked_trips)

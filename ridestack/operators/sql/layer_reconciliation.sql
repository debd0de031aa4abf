-- Silver against bronze: row counts, their ratio and the ninety-percent check.
SELECT bronze_rows, silver_rows,
  COALESCE(CAST(silver_rows AS DOUBLE) / NULLIF(bronze_rows, 0), 0.0) AS ratio,
  silver_rows > 0 AND COALESCE(CAST(silver_rows AS DOUBLE) / NULLIF(bronze_rows, 0), 0.0) >= 0.90 AS passed
FROM (SELECT (SELECT count(*) FROM trip_records) AS bronze_rows, (SELECT count(*) FROM valid_trips) AS silver_rows)

-- Trip ids in two or more raw rows, with copies, distinct files and distinct contents.
WITH ids AS (SELECT * FROM trip_records WHERE trip_id IS NOT NULL),
copies AS (
  SELECT trip_id, count(*) AS copies, count(DISTINCT source_file) AS files
  FROM ids GROUP BY trip_id HAVING count(*) >= 2
),
versions AS (
  SELECT trip_id, count(*) AS versions FROM (
    SELECT DISTINCT trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
      pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, trip_distance,
      fare_amount, tip_amount, tolls_amount, total_amount, payment_type, pickup_borough,
      dropoff_borough, rate_code
    FROM ids
  ) GROUP BY trip_id
)
SELECT trip_id, CAST(copies AS BIGINT) AS copies, CAST(files AS BIGINT) AS files, CAST(versions AS BIGINT) AS versions
FROM copies JOIN versions USING (trip_id)

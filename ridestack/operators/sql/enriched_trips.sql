-- Every trip record with the silver enrichments, in DuckDB's dialect.
SELECT
  trip_id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  trip_distance, fare_amount, tip_amount, tolls_amount, total_amount,
  payment_type, pickup_borough, dropoff_borough, rate_code, source_file, arrived_at,
  CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE) / 60.0 AS trip_duration_minutes,
  CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile,
  CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 10 THEN 'medium'
       WHEN trip_distance < 30 THEN 'long' ELSE 'very_long' END AS distance_category,
  CASE WHEN hour(pickup_datetime) >= 6 AND hour(pickup_datetime) < 10 THEN 'morning_rush'
       WHEN hour(pickup_datetime) >= 10 AND hour(pickup_datetime) < 16 THEN 'daytime'
       WHEN hour(pickup_datetime) >= 16 AND hour(pickup_datetime) < 20 THEN 'evening_rush'
       ELSE 'night' END AS time_of_day,
  CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
  CASE WHEN dayofweek(pickup_datetime) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
  CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS pickup_dow,
  CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
  CAST(day(pickup_datetime) AS INTEGER) AS pickup_day,
  CAST(pickup_datetime AS DATE) AS pickup_date
FROM (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS pickup_datetime,
    CASE WHEN regexp_full_match(dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS dropoff_datetime
  )
  FROM trip_records
) AS parsed

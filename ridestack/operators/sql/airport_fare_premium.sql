-- Mean fare of airport-rate trips against standard-rate trips.
WITH t AS (
  SELECT v.fare_amount, v.rate_code = '1' AS is_standard,
    COALESCE(v.rate_code IN (SELECT rate_code FROM rate_codes WHERE is_airport), FALSE) AS is_airport
  FROM valid_trips v
)
SELECT count(*) FILTER (WHERE is_airport) AS airport_trips,
  count(*) FILTER (WHERE is_standard) AS standard_trips,
  avg(fare_amount) FILTER (WHERE is_airport) AS airport_avg_fare,
  avg(fare_amount) FILTER (WHERE is_standard) AS standard_avg_fare,
  avg(fare_amount) FILTER (WHERE is_airport) / avg(fare_amount) FILTER (WHERE is_standard) AS premium
FROM t

-- Manhattan pickups per hour against the busiest of the other four named boroughs.
WITH per AS (
  SELECT pickup_hour, pickup_borough, count(*) AS n FROM valid_trips
  WHERE pickup_borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island')
  GROUP BY pickup_hour, pickup_borough
), h AS (
  SELECT pickup_hour,
    CAST(COALESCE(sum(n) FILTER (WHERE pickup_borough = 'Manhattan'), 0) AS BIGINT) AS manhattan_trips,
    CAST(COALESCE(max(n) FILTER (WHERE pickup_borough <> 'Manhattan'), 0) AS BIGINT) AS max_other_trips
  FROM per GROUP BY pickup_hour
)
SELECT *, CASE WHEN max_other_trips > 0 THEN CAST(manhattan_trips AS DOUBLE) / max_other_trips END AS ratio FROM h

-- Valid trips per whole days between pickup date and arrival date (UTC), with their share.
SELECT lag_days, trips, CAST(trips AS DOUBLE) / sum(trips) OVER () AS share
FROM (
  SELECT CAST(date_diff('day', pickup_date, CAST(timezone('UTC', arrived_at) AS DATE)) AS INTEGER) AS lag_days,
    count(*) AS trips
  FROM valid_trips GROUP BY 1
)

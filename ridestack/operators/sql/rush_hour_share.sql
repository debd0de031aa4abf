-- Share of each day's valid trips starting in a rush band.
SELECT pickup_date, count(*) AS total_trips,
  count(*) FILTER (WHERE time_of_day IN ('morning_rush', 'evening_rush')) AS rush_trips,
  CAST(count(*) FILTER (WHERE time_of_day IN ('morning_rush', 'evening_rush')) AS DOUBLE) / count(*) AS rush_share
FROM valid_trips GROUP BY pickup_date

-- Exact z-score test against the rolling frame: (n*x - S)^2 * (n - 1) > 4 * n * (n*Q - S^2).
WITH f AS (
  SELECT pickup_date, pickup_hour, pickup_borough, daily_trips,
    CAST(count(*) OVER w AS HUGEINT) AS n,
    CAST(sum(daily_trips) OVER w AS HUGEINT) AS s,
    CAST(sum(CAST(daily_trips AS HUGEINT) * daily_trips) OVER w AS HUGEINT) AS q
  FROM daily_trips
  WINDOW w AS (PARTITION BY pickup_hour, pickup_borough ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT pickup_date, pickup_hour, pickup_borough, daily_trips,
  COALESCE(n * q - s * s > 0 AND (n * daily_trips - s) * (n * daily_trips - s) * (n - 1) > 4 * n * (n * q - s * s), FALSE)
    AS is_demand_anomaly
FROM f

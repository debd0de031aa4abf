-- Each vendor's daily rank by trips (ties by id, NULL vendor unranked) and share of the day's revenue.
WITH per AS (
  SELECT pickup_date, vendor_id, count(*) AS trips,
    sum(CASE WHEN isfinite(total_amount) THEN CAST(CAST(total_amount AS DECIMAL(20,10)) * 10000000000 AS HUGEINT) END) AS rev_u
  FROM valid_trips GROUP BY pickup_date, vendor_id
)
SELECT pickup_date, vendor_id, trips,
  CAST(sign(rev_u) * ((2 * abs(rev_u) + 100000000) // 200000000) AS DOUBLE) / 100 AS revenue,
  CASE WHEN vendor_id IS NOT NULL THEN
    CAST(row_number() OVER (PARTITION BY pickup_date ORDER BY vendor_id IS NULL, trips DESC, vendor_id) AS INTEGER) END AS daily_rank,
  CAST(rev_u AS DOUBLE) / CAST(sum(rev_u) OVER (PARTITION BY pickup_date) AS DOUBLE) AS revenue_share
FROM per

-- Share of revenue earned by the first ceil(V/10) vendors by trip count.
WITH per AS (
  SELECT vendor_id, count(*) AS trips, sum(CAST(total_amount AS DECIMAL(38,10))) AS revenue
  FROM valid_trips GROUP BY vendor_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY trips DESC, vendor_id) AS rk, count(*) OVER () AS v
  FROM per WHERE vendor_id IS NOT NULL
), top AS (
  SELECT CAST(count(*) AS BIGINT) AS vendors, sum(revenue) FILTER (WHERE rk <= ceil(v / 10.0)) AS top_revenue FROM ranked
)
SELECT vendors, CAST(ceil(vendors / 10.0) AS BIGINT) AS top_vendors, CAST(top_revenue AS DOUBLE) AS top_revenue,
  CAST((SELECT sum(revenue) FROM per) AS DOUBLE) AS total_revenue,
  CAST(top_revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM per) AS DOUBLE) AS revenue_share
FROM top

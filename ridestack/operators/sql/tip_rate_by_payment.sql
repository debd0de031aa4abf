-- Mean tip over fare per payment method; unmatched codes form the NULL method.
SELECT p.method, count(*) AS trips, count(v.tip_amount) AS tipped_trips,
  avg(v.tip_amount / v.fare_amount) AS avg_tip_rate
FROM valid_trips v LEFT JOIN payment_codes p ON v.payment_type = p.payment_code
GROUP BY p.method

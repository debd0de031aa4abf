-- Valid trips per payment code outside the allowed list, NULL included.
SELECT payment_type, count(*) AS trips FROM valid_trips
WHERE NOT COALESCE(payment_type IN ('1', '2', '3', '4', '5', '6', 'CRD', 'CSH', 'DIS', 'NOC'), FALSE)
GROUP BY payment_type

-- Mean fare per mile per day type and time band.
SELECT day_type, time_of_day, count(*) AS trip_count, avg(fare_per_mile) AS avg_fare_per_mile
FROM valid_trips GROUP BY day_type, time_of_day

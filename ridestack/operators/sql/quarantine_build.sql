-- Quarantine as written by the silver build: the rejected trips.
SELECT * FROM rejected_trips

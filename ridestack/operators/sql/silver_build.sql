-- Silver as written by the silver build: the valid trips.
SELECT * FROM valid_trips

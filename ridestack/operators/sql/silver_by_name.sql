-- Silver read through its registered table name: the valid trips.
SELECT * FROM valid_trips

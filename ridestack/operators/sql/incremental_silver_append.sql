-- Once the stream is drained, silver holds exactly the valid trips.
SELECT * FROM valid_trips

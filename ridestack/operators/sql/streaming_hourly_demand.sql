-- Once the stream is drained, hourly demand equals the batch build over all trips.
SELECT * FROM hourly_demand

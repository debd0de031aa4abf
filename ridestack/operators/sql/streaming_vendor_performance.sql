-- Once the stream is drained, vendor performance equals the batch build over all trips.
SELECT * FROM driver_performance

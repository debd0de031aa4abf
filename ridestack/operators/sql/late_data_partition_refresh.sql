-- After folding late arrivals in, hourly demand equals a build over all trips.
SELECT * FROM hourly_demand

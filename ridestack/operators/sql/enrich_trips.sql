-- Every trip record with all silver enrichments, none dropped.
SELECT * FROM enriched_trips

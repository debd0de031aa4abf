-- Enriched trips failing at least one rule, undecidable rows included.
SELECT * EXCLUDE (is_valid) FROM checked_trips WHERE NOT is_valid

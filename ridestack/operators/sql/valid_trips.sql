-- Enriched trips passing every validity rule.
SELECT * EXCLUDE (is_valid) FROM checked_trips WHERE is_valid

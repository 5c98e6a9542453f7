SELECT DISTINCT ON (event_id) * EXCLUDE (event_time)
FROM keyed_events
ORDER BY _ingested_at, COLUMNS(*) DESC

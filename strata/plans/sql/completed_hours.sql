SELECT *
FROM all_hours
WHERE window_end + INTERVAL 1 HOUR <= (SELECT max(event_time) FROM keyed_events)

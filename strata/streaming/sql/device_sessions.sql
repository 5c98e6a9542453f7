WITH paused AS (
    SELECT
        *,
        event_time > lag(event_time) OVER in_order + INTERVAL 15 MINUTE AS follows_pause
    FROM keyed_events
    WHERE device_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY device_id ORDER BY event_time)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_pause) OVER (PARTITION BY device_id ORDER BY event_time) AS number
    FROM paused
)
SELECT
    device_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'IDLE') AS idle_count,
    count(*) FILTER (event_type = 'MOVE') AS move_count,
    count(*) FILTER (event_type = 'ALERT') AS alert_count,
    min(battery_pct) AS min_battery_pct
FROM numbered
GROUP BY device_id, number

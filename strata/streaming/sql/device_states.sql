SELECT
    device_id,
    event_time AS last_seen,
    warehouse_id,
    zone,
    event_type,
    battery_pct,
    count(*) OVER device AS total_events,
    max(event_time) FILTER (event_type = 'ALERT') OVER device AS last_alert_at
FROM keyed_events
WHERE device_id IS NOT NULL AND event_time IS NOT NULL
WINDOW device AS (PARTITION BY device_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY device_id
    ORDER BY
        event_time DESC, event_id DESC, _ingested_at DESC, device_type DESC, warehouse_id DESC,
        zone DESC, event_type DESC, event_timestamp DESC, speed_mph DESC, battery_pct DESC
)

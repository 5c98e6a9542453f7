WITH placed AS (
    SELECT
        *,
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM keyed_events
    LEFT JOIN gold_dim_warehouse USING (warehouse_id)
    WHERE event_time IS NOT NULL
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    region,
    count(*) AS total_events,
    count(*) FILTER (event_type = 'ALERT') AS alert_count,
    alert_count / total_events AS alert_rate,
    min(battery_pct) AS min_battery_pct
FROM placed
GROUP BY window_start, region

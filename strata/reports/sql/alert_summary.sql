WITH zones AS (
    SELECT
        warehouse_id, zone, window_start, event_hour,
        sum(alert_count)::bigint AS total_alerts,
        sum(total_events)::bigint AS total_events,
        avg(avg_battery_pct)::decimal(38, 10) AS battery,
        min(min_battery_pct) AS lowest
    FROM completed_hours
    WHERE window_start >= TIMESTAMP '2025-12-31 06:00:00'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (battery, lowest),
    round((total_alerts / total_events * 100)::varchar::decimal(38, 20), 2)::double
        AS alert_rate_pct,
    round(battery, 2)::double AS avg_battery,
    lowest AS lowest_battery
FROM zones
ORDER BY window_start DESC, alert_rate_pct DESC, warehouse_id NULLS FIRST, zone NULLS FIRST

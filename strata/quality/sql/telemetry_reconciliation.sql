WITH days AS (
    SELECT event_date, warehouse_id, sum(total_events)::bigint AS daily_events
    FROM gold_kpi_iot_summary
    GROUP BY ALL
),
hours AS (
    SELECT window_start::date AS day, warehouse_id AS site, sum(total_events)::bigint AS events
    FROM completed_hours
    GROUP BY ALL
)
SELECT
    days.*,
    coalesce(events, 0) AS hourly_events,
    daily_events - hourly_events AS missing_events,
    CASE
        WHEN event_date IS NULL THEN 'untimed'
        WHEN missing_events = 0 THEN 'equal'
        WHEN event_date < (SELECT (max(event_time) - INTERVAL 1 HOUR)::date FROM keyed_events)
            THEN 'differs'
        ELSE 'open'
    END AS status
FROM days
LEFT JOIN hours ON day = event_date AND site IS NOT DISTINCT FROM warehouse_id

WITH marts (source, days) AS (
    SELECT 'Batch (daily grain)', list(event_date) FROM gold_kpi_iot_summary
    UNION ALL
    SELECT 'Stream (hourly grain)', list(window_start::date) FROM completed_hours
)
SELECT
    source,
    coalesce(len(days), 0) AS "rows",
    list_min(days) AS earliest,
    list_max(days) AS latest
FROM marts

WITH visits AS (
    SELECT *, duration_minutes > 0 AND num_pallets IS NOT NULL AS is_timed FROM gold_fact_dock
)
SELECT
    warehouse_id,
    activity_hour,
    is_inbound,
    count(*) AS visits,
    coalesce(sum(num_pallets), 0)::bigint AS pallets,
    avg(duration_minutes) FILTER (is_timed) AS avg_duration_minutes,
    sum(num_pallets) FILTER (is_timed) / (sum(duration_minutes) FILTER (is_timed) / 60)
        AS pallets_per_hour
FROM visits
GROUP BY ALL

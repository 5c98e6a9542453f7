SELECT * EXCLUDE (
    max_speed_mph, min_battery_pct, avg_temp_f, total_carrying_qty, idle_count, move_count, date_key
)
FROM completed_hours
ORDER BY
    window_start DESC,
    device_id NULLS FIRST,
    device_type NULLS FIRST,
    warehouse_id NULLS FIRST,
    zone NULLS FIRST
LIMIT 20

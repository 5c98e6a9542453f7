-- Rounding goes through a decimal, so that a mean such as 2.675 counts as exactly halfway.
SELECT
    date_trunc('hour', event_time) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    device_id, device_type, warehouse_id, zone,
    count(*) AS total_events,
    round(avg(speed_mph)::decimal(38, 10), 2)::double AS avg_speed_mph,
    round(max(speed_mph)::decimal(38, 10), 2)::double AS max_speed_mph,
    round(avg(battery_pct)::decimal(38, 10), 2)::double AS avg_battery_pct,
    round(min(battery_pct)::decimal(38, 10), 2)::double AS min_battery_pct,
    round(avg(temperature_f)::decimal(38, 10), 2)::double AS avg_temp_f,
    sum(carrying_qty)::bigint AS total_carrying_qty,
    count(*) FILTER (event_type = 'ALERT') AS alert_count,
    count(*) FILTER (event_type = 'IDLE') AS idle_count,
    count(*) FILTER (event_type = 'MOVE') AS move_count,
    round((alert_count / total_events)::decimal(38, 10), 4)::double AS alert_rate,
    replace(window_start::date::varchar, '-', '')::int AS date_key,
    hour(window_start)::int AS event_hour
FROM keyed_events
WHERE event_time IS NOT NULL
GROUP BY window_start, device_id, device_type, warehouse_id, zone

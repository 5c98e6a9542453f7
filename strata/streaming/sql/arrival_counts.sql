SELECT
    _ingested_at::date AS ingest_date,
    warehouse_id,
    CASE
        WHEN event_time IS NULL THEN 'no_time'
        WHEN event_time > _ingested_at THEN 'future'
        WHEN event_time < _ingested_at - INTERVAL 1 HOUR THEN 'late'
        ELSE 'on_time'
    END AS arrival,
    count(*) AS total_events,
    floor(max(epoch_us(_ingested_at) - epoch_us(event_time)) * 0.000001)::bigint AS max_lag_seconds
FROM keyed_events
GROUP BY ALL

SELECT
    * REPLACE (make_timestamp(epoch_us(_ingested_at)) AS _ingested_at),
    try_cast(trim(event_timestamp) AS timestamp) AS event_time
FROM raw_iot_events
WHERE event_id IS NOT NULL

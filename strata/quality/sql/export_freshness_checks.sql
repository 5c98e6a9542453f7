WITH stamps (tbl, micros) AS (
    SELECT 'gold_fact_orders', max(epoch_us(_ingested_at))
    FROM raw_orders
    WHERE order_id IS NOT NULL
    UNION ALL
    SELECT 'gold_fact_inventory', max(epoch_us(_ingested_at))
    FROM raw_inventory
    WHERE inventory_id IS NOT NULL
    UNION ALL
    SELECT 'gold_kpi_iot_summary', max(epoch_us(_ingested_at))
    FROM keyed_events
),
aged AS (
    SELECT *, epoch(TIMESTAMP '2026-01-01 06:00:00') - micros // 1000000 AS seconds FROM stamps
)
SELECT
    tbl,
    make_timestamp(micros) AS last_loaded,
    round((seconds / 3600)::decimal(38, 10), 1)::double AS hours_since_load,
    if(hours_since_load <= 25, 'PASS', 'FAIL') AS status
FROM aged
ORDER BY hours_since_load DESC, tbl

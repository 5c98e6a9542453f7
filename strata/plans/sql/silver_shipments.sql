WITH newest AS (
    SELECT DISTINCT ON (shipment_id) * EXCLUDE (_ingested_at)
    FROM raw_shipments
    WHERE shipment_id IS NOT NULL
    ORDER BY _ingested_at DESC, COLUMNS(*) DESC
)
SELECT
    newest.* REPLACE (
        try_cast(trim(ship_date) AS date) AS ship_date,
        try_cast(trim(estimated_delivery) AS date) AS estimated_delivery,
        try_cast(trim(actual_delivery) AS date) AS actual_delivery,
        upper(trim(status, ' ')) AS status
    ),
    if(
        actual_delivery IS NULL OR estimated_delivery IS NULL,
        0,
        try_cast(trim(actual_delivery) AS date) - try_cast(trim(estimated_delivery) AS date)
    )::int AS delay_days,
    if(weight_lbs > 0, shipping_cost / weight_lbs, NULL) AS cost_per_lb,
    carrier_name,
    service_level,
    avg_transit_days,
    current_carriers.cost_per_lb AS carrier_rate_per_lb
FROM newest
LEFT JOIN current_carriers USING (carrier_id)

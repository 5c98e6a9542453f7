SELECT
    carrier_id,
    ship_month,
    any_value(carrier_name) AS carrier_name,
    any_value(service_level) AS service_level,
    count(*) AS shipments,
    count(actual_delivery) AS delivered,
    avg(is_on_time::int) AS on_time_rate,
    avg(delay_days) FILTER (actual_delivery IS NOT NULL) AS avg_delay_days,
    avg(actual_delivery - ship_date) AS avg_days_in_transit,
    sum(shipping_cost) AS shipping_cost,
    sum(shipping_cost) FILTER (cost_per_lb IS NOT NULL)
        / sum(weight_lbs) FILTER (cost_per_lb IS NOT NULL) AS cost_per_lb
FROM gold_fact_shipments
GROUP BY carrier_id, ship_month

SELECT
    shipment_id, order_id, carrier_id, carrier_name, service_level, origin_warehouse_id, ship_date,
    estimated_delivery, actual_delivery, status, weight_lbs, shipping_cost, is_on_time,
    ifnull(delay_days, 0) AS delay_days,
    num_packages, cost_per_lb, avg_transit_days,
    replace(ship_date::varchar, '-', '')::int AS date_key,
    left(ship_date::varchar, 7) AS ship_month
FROM silver_shipments

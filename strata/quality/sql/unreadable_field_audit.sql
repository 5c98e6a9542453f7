WITH declared (tbl, place, column_name, kind) AS (
    VALUES
    ('raw_customers', 8, 'credit_limit', 'double'),
    ('raw_customers', 13, 'created_date', 'date'),
    ('raw_customers', 14, '_ingested_at', 'timestamp'),
    ('raw_suppliers', 10, 'lead_time_days', 'int'),
    ('raw_suppliers', 11, 'reliability_score', 'double'),
    ('raw_suppliers', 12, 'is_preferred', 'boolean'),
    ('raw_suppliers', 13, 'since_date', 'date'),
    ('raw_suppliers', 14, '_ingested_at', 'timestamp'),
    ('raw_employees', 8, 'hire_date', 'date'),
    ('raw_employees', 9, 'hourly_rate', 'double'),
    ('raw_employees', 10, 'is_active', 'boolean'),
    ('raw_employees', 11, '_ingested_at', 'timestamp'),
    ('raw_locations', 9, 'max_weight_kg', 'double'),
    ('raw_locations', 10, 'max_volume_cuft', 'double'),
    ('raw_locations', 11, 'is_active', 'boolean'),
    ('raw_locations', 12, '_ingested_at', 'timestamp'),
    ('raw_purchase_orders', 5, 'po_date', 'date'),
    ('raw_purchase_orders', 6, 'expected_delivery', 'date'),
    ('raw_purchase_orders', 7, 'actual_delivery', 'date'),
    ('raw_purchase_orders', 9, 'qty_ordered', 'int'),
    ('raw_purchase_orders', 10, 'unit_cost', 'double'),
    ('raw_purchase_orders', 11, 'total_cost', 'double'),
    ('raw_purchase_orders', 12, 'is_on_time', 'boolean'),
    ('raw_purchase_orders', 13, '_ingested_at', 'timestamp'),
    ('raw_supplier_performance', 3, 'on_time_rate', 'double'),
    ('raw_supplier_performance', 4, 'fill_rate', 'double'),
    ('raw_supplier_performance', 5, 'defect_rate', 'double'),
    ('raw_supplier_performance', 6, 'avg_lead_days', 'double'),
    ('raw_supplier_performance', 7, 'score', 'double'),
    ('raw_supplier_performance', 8, 'total_pos', 'int'),
    ('raw_supplier_performance', 9, 'on_time_deliveries', 'int'),
    ('raw_supplier_performance', 10, 'period_month', 'int'),
    ('raw_supplier_performance', 11, 'period_year', 'int'),
    ('raw_supplier_performance', 13, '_ingested_at', 'timestamp'),
    ('raw_carriers', 4, 'avg_transit_days', 'int'),
    ('raw_carriers', 5, 'cost_per_lb', 'double'),
    ('raw_carriers', 7, 'is_active', 'boolean'),
    ('raw_carriers', 8, 'contract_start', 'date'),
    ('raw_carriers', 9, 'contract_end', 'date'),
    ('raw_carriers', 11, '_ingested_at', 'timestamp'),
    ('raw_warehouses', 8, 'capacity_sqft', 'int'),
    ('raw_warehouses', 9, 'num_docks', 'int'),
    ('raw_warehouses', 10, 'num_zones', 'int'),
    ('raw_warehouses', 13, 'is_active', 'boolean'),
    ('raw_warehouses', 14, '_ingested_at', 'timestamp'),
    ('raw_date_dim', 1, 'date_key', 'int'),
    ('raw_date_dim', 2, 'full_date', 'date'),
    ('raw_date_dim', 3, 'day_of_week', 'int'),
    ('raw_date_dim', 5, 'week_num', 'int'),
    ('raw_date_dim', 6, 'month_num', 'int'),
    ('raw_date_dim', 8, 'quarter', 'int'),
    ('raw_date_dim', 9, 'year', 'int'),
    ('raw_date_dim', 11, 'is_weekend', 'boolean'),
    ('raw_date_dim', 12, 'is_holiday', 'boolean'),
    ('raw_date_dim', 13, '_ingested_at', 'timestamp')
),
judged AS (
    SELECT
        tbl,
        column_name,
        feed,
        field[place] AS text,
        text IS NOT NULL AND CASE kind
            WHEN 'int' THEN whole[place] IS NULL
            WHEN 'double' THEN number[place] IS NULL
            WHEN 'boolean' THEN flag[place] IS NULL
            ELSE stamp[place] IS NULL
        END AS is_lost
    FROM declared
    LEFT JOIN feed_fields ON feed = tbl
)
SELECT
    tbl,
    column_name,
    count(feed) AS "rows",
    count(feed) - count(text) AS missing,
    count(*) FILTER (is_lost) AS unreadable,
    min(text) FILTER (is_lost) AS example
FROM judged
GROUP BY tbl, column_name
ORDER BY tbl, column_name

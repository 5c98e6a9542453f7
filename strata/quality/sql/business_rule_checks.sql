WITH rules (rule) AS (
    VALUES
        ('no_negative_order_value'),
        ('fulfillment_rate_range'),
        ('no_null_customer_id'),
        ('no_null_date_key'),
        ('date_key_format'),
        ('referential_integrity_customer'),
        ('referential_integrity_date'),
        ('no_negative_inventory_value'),
        ('supplier_score_range'),
        ('positive_labor_cost')
)
SELECT rule, count(row_key) AS violations, if(violations = 0, 'PASS', 'FAIL') AS status
FROM rules
LEFT JOIN violating_rows USING (rule)
GROUP BY rule
ORDER BY status DESC, rule

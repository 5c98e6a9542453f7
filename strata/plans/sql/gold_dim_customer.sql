SELECT
    customer_id,
    first_name,
    last_name,
    first_name || ' ' || last_name AS full_name,
    * EXCLUDE (customer_id, first_name, last_name, email, phone, created_date),
    created_date
FROM silver_customers
